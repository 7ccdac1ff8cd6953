"""Streaming jobs on the request log: a deduplicated fetch queue and a join of requests to their fetches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsift.functions.dates import to_epoch_micros, to_time_bucket
from crawlsift.operators.filters import filter_domains
from crawlsift.operators.pages import usable_fetches, with_url_key
from crawlsift.operators.skew import skew_join, narrow_to, prune_to_nearby_slots
from crawlsift.sources.store import KeyedStore, Store
from crawlsift.streaming.core import deduplicate_stream, start


class FetchQueue:
    """A Parquet directory with one request per site, URL key and stage."""

    SCHEMA = (
        "site_id bigint, url_key string, stage string, request_id bigint, url string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def feed(
        self,
        requests_df: DataFrame,
        sites_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Append deduplicated requests. Off-site requests are dropped first, so they cannot suppress valid ones."""
        allowed_df = with_url_key(filter_domains(requests_df, sites_df))
        keys = ["site_id", "url_key", "stage"]
        deduplicated_df = deduplicate_stream(
            allowed_df.select(*keys, "request_id", "url"), keys
        )
        return start(deduplicated_df, self.path, checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


class RequestFetchJoin:
    """A table that joins each request to the usable fetches of its page within the timeout.

    A stream-stream join would either need a watermark and miss late fetches, or keep unbounded state. Instead, both
    sides are stored sorted by time slot, and each micro-batch is joined to nearby slots. A request is written as
    unmatched on arrival, and :meth:`read` replaces that placeholder row with any matches.
    """

    PAGE = ("site_id", "url_key")

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(minutes=10)
    ):
        id_schema = "request_id bigint, page_id bigint"
        self.patience = timeout
        event_store = Store(
            spark,
            f"{path}/events",
            f"{id_schema}, site_id bigint, url_key string, micros bigint, slot bigint",
        )
        self.events = KeyedStore(
            event_store, lambda df: df.distinct().sortWithinPartitions("slot")
        )
        match_store = Store(
            spark, f"{path}/answers", f"{id_schema}, wait_micros bigint"
        )
        self.answers = KeyedStore(match_store, lambda df: df.distinct())

    def feed(
        self,
        requests_df: DataFrame,
        fetches_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Join the request and fetch streams, regardless of arrival order."""

        def to_events(
            df: DataFrame, id_column: str, timestamp_column: str
        ) -> DataFrame:
            time_columns = to_epoch_micros(timestamp_column).alias(
                "micros"
            ), to_time_bucket(timestamp_column, self.patience).alias("slot")
            return df.select(id_column, *self.PAGE, *time_columns)

        request_events_df = to_events(
            with_url_key(requests_df), "request_id", "requested_at"
        )
        fetch_events_df = to_events(usable_fetches(fetches_df), "page_id", "fetched_at")
        return start(
            request_events_df.unionByName(fetch_events_df, allowMissingColumns=True),
            self._match,
            checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per request and matching fetch, and one with nulls for each request that is unmatched."""
        df = self.answers.read()
        requests_df = df.filter(F.col("page_id").isNull()).select("request_id")
        return skew_join(
            requests_df, df.filter(F.col("page_id").isNotNull()), ["request_id"]
        )

    def _match(self, batch_df: DataFrame) -> None:
        new_events_df = self.events.upsert(batch_df)
        nearby_events_df = narrow_to(
            prune_to_nearby_slots(
                self.events.store.read(), new_events_df, "slot", reach=1
            ),
            new_events_df,
            self.PAGE,
        )
        matches_df = self._answers(new_events_df, nearby_events_df).union(
            self._answers(nearby_events_df, new_events_df)
        )
        self.answers.upsert(
            matches_df.unionByName(
                new_events_df.select("request_id").dropna(), allowMissingColumns=True
            )
        )

    def _answers(self, requests_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
        """Join requests to fetches within the timeout. Only a request's own slot and the next can contain a match."""
        candidate_slots = F.explode(F.array("slot", F.col("slot") + 1))
        request_events_df = (
            requests_df.filter("page_id IS NULL")
            .drop("page_id")
            .withColumn("slot", candidate_slots)
        )
        fetch_events_df = (
            fetches_df.filter("request_id IS NULL")
            .drop("request_id")
            .withColumnRenamed("micros", "answered")
        )
        joined_df = skew_join(
            request_events_df, fetch_events_df, [*self.PAGE, "slot"], "inner"
        )
        latencies_df = joined_df.selectExpr(
            "request_id", "page_id", "answered - micros AS wait_micros"
        )
        return latencies_df.filter(
            F.col("wait_micros").between(0, self.patience // timedelta(microseconds=1))
        )
