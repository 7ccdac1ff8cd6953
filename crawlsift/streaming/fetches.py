"""Tables maintained from a stream of fetches: office records, hourly health metrics and crawl sessions.

In each table, the winning row for a key depends only on row values (a higher ``page_id`` or count). Upserts are
therefore commutative, and late rows and replayed batches need no special handling.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsift.functions.dates import to_time_bucket
from crawlsift.functions.urls import url_host
from crawlsift.operators.extract import extract_records
from crawlsift.operators.pages import is_usable, usable_fetches
from crawlsift.operators.sites import of_layout
from crawlsift.operators.skew import narrow_to, prune_to_nearby_slots, pick_per_key
from crawlsift.plans.directory import Directory
from crawlsift.sources.store import KeyedStore, Store
from crawlsift.sources.tables import RECORD_ARRAYS_SCHEMA
from crawlsift.streaming.core import deduplicate_stream, start

FETCH_KINDS = ("usable", "redirected", "refused", "failed")
REFUSED_STATUSES = (403, 429)


class LatestOfficeRecords:
    """One record per office, extracted from its latest usable detail page."""

    def __init__(self, spark: SparkSession, path: str, job: Directory = Directory()):
        schema = (
            f"site_id bigint, url_key string, page_id bigint, {RECORD_ARRAYS_SCHEMA}"
        )
        self.table = _create_keyed_store(
            spark, path, schema, ["site_id", "url_key"], ["page_id"]
        )
        self.job = job

    def feed(
        self,
        fetches_df: DataFrame,
        sites_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        pages_df = of_layout(usable_fetches(fetches_df), sites_df, self.job.layout)
        records_df = extract_records(
            pages_df.filter(F.col("url_key").contains(self.job.detail_url)),
            self.job.record_fields,
        )
        return start(
            self.job.finish(records_df), self.table.upsert, checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class FetchHealth:
    """Fetch counts per site and clock hour, split into ``usable``, ``redirected``, ``refused`` and ``failed``."""

    def __init__(self, spark: SparkSession, path: str):
        counts_schema = ", ".join(
            f"{name} bigint" for name in ("fetches", *FETCH_KINDS)
        )
        schema = f"site_id bigint, hour_start timestamp_ntz, {counts_schema}"
        self.table = _create_keyed_store(
            spark, path, schema, ["site_id", "hour_start"], ["fetches"]
        )

    def feed(
        self,
        fetches_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        fetch_kind = (
            F.when(is_usable(), "usable")
            .when(F.col("http_status").between(300, 399), "redirected")
            .when(F.col("http_status").isin(*REFUSED_STATUSES), "refused")
            .otherwise("failed")
        )
        deduplicated_df = deduplicate_stream(
            fetches_df.select(
                "page_id", "site_id", "fetched_at", fetch_kind.alias("kind")
            ),
            ["page_id"],
        )
        kind_counts = (
            F.count_if(F.col("kind") == name).alias(name) for name in FETCH_KINDS
        )
        hourly_df = deduplicated_df.groupBy(
            "site_id", F.window("fetched_at", "1 hour")
        ).agg(F.count("*").alias("fetches"), *kind_counts)
        updates_df = hourly_df.withColumn("hour_start", F.col("window.start")).drop(
            "window"
        )
        return start(
            updates_df, self.table.upsert, checkpoint, trigger_interval, mode="update"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CrawlSessions:
    """Fetch sessions per site and host, where inactivity longer than ``gap`` starts a new session.

    ``session_window`` would have to drop late rows or emit every session in every batch, and it sorts all of a
    host's fetches in one task. Instead, the stream aggregates fetches into time slots of length ``gap``. No session
    boundary can fall inside a slot, so sessions can be derived exactly from a few dozen slots per host per day.

    Each micro-batch rebuilds sessions only for the affected hosts and periods (``PERIOD_SLOTS`` slots each). Sessions
    that cross a period boundary are stored as segments, which :meth:`read` merges.
    """

    HOST = ("site_id", "host")
    PERIOD = ("period", *HOST)
    PERIOD_SLOTS = 48

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        interval_schema = "started_at timestamp_ntz, ended_at timestamp_ntz, fetches bigint, usable bigint"
        schema = f"period bigint, site_id bigint, host string, slot bigint, {interval_schema}"
        keys = [*self.PERIOD, "slot"]
        self.slots = _create_keyed_store(
            spark, f"{path}/slots", schema, keys, ["fetches"]
        )
        # A session is keyed by its first slot, until a late fetch permanently merges it into an earlier session.
        self.sessions = _create_keyed_store(
            spark,
            f"{path}/sessions",
            f"{schema}, absorbed boolean",
            keys,
            ["absorbed", "fetches"],
        )
        self.gap = gap

    def feed(
        self,
        fetches_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        with_host_df = fetches_df.withColumn("host", url_host("url")).dropna(
            subset=["host"]
        )
        deduplicated_df = deduplicate_stream(
            with_host_df.select(
                "page_id", *self.HOST, "fetched_at", is_usable().alias("ok")
            ),
            ["page_id"],
        )
        slots_df = deduplicated_df.groupBy(
            *self.HOST, to_time_bucket("fetched_at", self.gap).alias("slot")
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("fetches"),
            F.count_if("ok").alias("usable"),
        )
        return start(
            slots_df, self._update, checkpoint, trigger_interval, mode="update"
        )

    def read(self) -> DataFrame:
        segments_df = self._in_runs(
            self.sessions.read().filter("NOT absorbed"), self.HOST
        )
        aggregations = {
            "started_at": F.min,
            "ended_at": F.max,
            "fetches": F.sum,
            "usable": F.sum,
        }
        merged_df = segments_df.groupBy(*self.HOST, "run").agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )
        return merged_df.drop("run")

    def _update(self, batch_df: DataFrame) -> None:
        changed_df = self.slots.upsert(
            batch_df.withColumn("period", F.floor(F.col("slot") / self.PERIOD_SLOTS))
        )
        slots_df = self.slots.read(
            lambda df: narrow_to(
                prune_to_nearby_slots(df, changed_df, "period"), changed_df, self.PERIOD
            )
        )
        join_keys = [*self.PERIOD, "slot"]
        flagged_df = slots_df.join(
            changed_df.select(*join_keys, F.lit(True).alias("changed")),
            join_keys,
            "left",
        )

        session_window = Window.partitionBy(*self.PERIOD, "run")
        aggregations = {
            "ended_at": F.max,
            "fetches": F.sum,
            "usable": F.sum,
            "changed": F.bool_or,
        }
        sessionized_df = self._in_runs(flagged_df, self.PERIOD)
        aggregated_df = sessionized_df.withColumns(
            {
                name: agg_func(name).over(session_window)
                for name, agg_func in aggregations.items()
            }
        )
        self.sessions.upsert(aggregated_df.filter("changed").drop("changed", "run"))

    def _in_runs(
        self, intervals_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        """Flag intervals within ``gap`` of the previous one as ``absorbed``, and add a session number, ``run``."""
        slot_window = Window.partitionBy(*partition_keys).orderBy("slot")
        is_continuation = F.coalesce(
            F.col("started_at") - F.lag("ended_at").over(slot_window)
            <= F.lit(self.gap),
            F.lit(False),
        )
        return intervals_df.withColumn("absorbed", is_continuation).withColumn(
            "run", F.count_if(~F.col("absorbed")).over(slot_window)
        )


def _create_keyed_store(
    spark: SparkSession, path: str, schema: str, key: list[str], order_by: list[str]
) -> KeyedStore:
    return KeyedStore(
        Store(spark, path, schema), lambda df: pick_per_key(df, key, order_by)
    )
