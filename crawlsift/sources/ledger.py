"""Ledgers: append-only tables of the contact values recorded for each site.

Any number of jobs and streams may append to one ledger, using optimistic concurrency control. Each writer deduplicates
against a snapshot and stages the new values. On a commit conflict, it checks the staged values against only the rows
added since, then retries. No value is lost or duplicated, and a crashed writer never blocks the others.
"""

import logging
import re
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlsift import files
from crawlsift.operators.filters import exclude_values
from crawlsift.operators.ordered import range_partition_rows
from crawlsift.operators.seen import drop_known, new_values
from crawlsift.operators.skew import (
    BROADCAST_BYTES,
    narrow_to,
    pick_per_key,
    stored_bytes,
)
from crawlsift.scratch import delete_materialized, materialize
from crawlsift.sources import buckets
from crawlsift.sources.buckets import FINGERPRINT_COLUMN, KEY_COLUMNS, LedgerLayout
from crawlsift.sources.store import (
    FOLD,
    Commit,
    Store,
    attempts,
    next_number,
    worth_folding,
)
from crawlsift.sources.tables import create_empty_df

log = logging.getLogger(__name__)

LINE_SCHEMA = "site_id bigint, value string"
# Imported rows keep their line_id; appended rows record their source day or page and their writer.
TABLE_SCHEMA = f"{LINE_SCHEMA}, line_id bigint, day date, url string, page_id bigint, writer string"

IMPORT_LABEL = "import"
LINE_BREAK_PATTERN = "[\r\n]"


@dataclass(frozen=True)
class LedgerView:
    """A view over a set of commits, used for deduplication. Accepted as a ledger by ``operators/seen.py``."""

    store: Store
    commits: Sequence[Commit]
    layout: LedgerLayout

    @property
    def has_buckets(self) -> bool:
        return any(commit.buckets for commit in self.commits)

    def drop_known(self, df: DataFrame, column: str) -> DataFrame:
        """Anti-join ``df`` against this view. The input must be unique by site and value."""
        if _total_size(self.commits) <= BROADCAST_BYTES and not self.has_buckets:
            ledger_df = self.store.load(self.commits).select(
                "site_id", F.col("value").alias(column)
            )
            return df.join(F.broadcast(ledger_df), ["site_id", column], "left_anti")
        batch_df = df.select(
            "site_id", F.col(column).alias("value"), F.struct("*").alias("row")
        )
        return self._drop_in_place(
            materialize(buckets.with_fingerprints(batch_df))
        ).select("row.*")

    def lines_among(self, fingerprints: list[int]) -> DataFrame:
        """Return the rows with the given fingerprints, pruning buckets and row groups that have no match."""
        unbucketed_df = buckets.with_fingerprints(
            self.store.load([commit for commit in self.commits if not commit.buckets])
        )
        dfs = [
            unbucketed_df,
            *(self._buckets_of(commit) for commit in self.commits if commit.buckets),
        ]
        fingerprint_filter = buckets.build_fingerprint_filter(fingerprints)
        return reduce(
            DataFrame.union,
            (df.filter(fingerprint_filter).select(*KEY_COLUMNS) for df in dfs),
        )

    def _drop_in_place(self, batch_df: DataFrame) -> DataFrame:
        probes = batch_df.select(FINGERPRINT_COLUMN).take(self.layout.max_probes + 1)
        if len(probes) <= self.layout.max_probes:
            return drop_known(
                batch_df, self.lines_among([probe[0] for probe in probes]), "value"
            )

        # A batch that would overflow a commit's buckets is larger than that commit, so use a regular join for it.
        min_buckets = max(stored_bytes(batch_df) / self.layout.bucket_bytes, 1)
        unmatched_df = batch_df
        if small_commits := [
            commit for commit in self.commits if commit.buckets < min_buckets
        ]:
            unmatched_df = drop_known(
                batch_df,
                narrow_to(self.store.load(small_commits), batch_df, ["value"]),
                "value",
            )
        for commit in self.commits:
            if commit.buckets >= min_buckets:
                unmatched_df = buckets.anti_join_buckets(
                    unmatched_df, self._buckets_of(commit), commit.buckets
                )
        return unmatched_df

    def _buckets_of(self, commit: Commit) -> DataFrame:
        return buckets.read_buckets(
            self.store.spark, self.store.folder_of(commit), commit.buckets
        )


class Ledger:
    """The ledgers of all sites, stored as a Parquet table or as text files with one value per line.

    A Parquet ledger records the ``writer`` of each appended row, and is compacted and bucketed according to ``layout``.
    A text ledger is partitioned into ``site_id=N`` directories and is not compacted automatically. It cannot store
    values containing line breaks, so those go to the ``quarantine`` table instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        writer: str | None = None,
        layout: LedgerLayout = LedgerLayout(),
    ):
        if format == "parquet":
            self.store = Store(spark, path, TABLE_SCHEMA)
        elif format == "text":
            self.store = Store(
                spark,
                path,
                LINE_SCHEMA,
                "text",
                partition_by=["site_id"],
                options={"lineSep": "\n"},
            )
        else:
            raise ValueError(f"format must be 'parquet' or 'text', not {format!r}")
        self.quarantine = Store(spark, f"{path}/quarantine", LINE_SCHEMA)
        self.writer, self.layout = writer, layout
        self._folding: Future | None = None

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the ledger has never been written."""
        return self.store.read()

    def view(self) -> LedgerView:
        """Return a snapshot of the current ledger."""
        return LedgerView(self.store, self.store.live_commits(), self.layout)

    def additions(self) -> DataFrame:
        """Return each ``email`` that jobs appended to a Parquet ledger, with its provenance columns."""
        return (
            self.read()
            .filter(F.col("line_id").isNull())
            .drop("line_id")
            .withColumnRenamed("value", "email")
        )

    def line_counts(self) -> DataFrame:
        """Return ``line_count``, ``is_new`` and ``writer`` for each site and value in a Parquet ledger."""
        is_new = (F.count("line_id") == 0).alias("is_new")
        return (
            self.read()
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.count("*").alias("line_count"),
                is_new,
                F.min("writer").alias("writer"),
            )
        )

    def numbered_lines(self) -> DataFrame:
        """Return all lines of a text ledger, with imported lines numbered per site in ``old_line_no``."""
        commits = self.store.live_commits()
        appended_df = self.store.load(
            [commit for commit in commits if commit.label != IMPORT_LABEL]
        )
        # Part files are numbered in line order, and a task reads each file split sequentially from its start.
        part_number = F.regexp_extract(
            F.input_file_name(), r"/part-(\d+)[^/]*$", 1
        ).try_cast("int")
        position_columns = {
            "part": part_number,
            "piece": F.input_file_block_start(),
            "row": F.monotonically_increasing_id(),
        }
        imported_df = self.store.load(
            [commit for commit in commits if commit.label == IMPORT_LABEL]
        ).withColumns(position_columns)
        numbered_df = (
            range_partition_rows(imported_df, ["site_id"], list(position_columns))
            .with_running_total("old_line_no", F.lit(1))
            .rows
        )
        return numbered_df.select("site_id", "value", "old_line_no").unionByName(
            appended_df, allowMissingColumns=True
        )

    def start_from(self, lines_df: DataFrame, line_break: str = "\n") -> "Ledger":
        """Import existing lines, preserving their order. Only one call across all jobs commits the import.

        A text ledger quarantines lines that match the ``line_break`` pattern.
        """
        staged_commit = None
        for _ in attempts(self.store.path):
            commit_number = self.store.commit_count()
            if self.store.has(IMPORT_LABEL):
                return self
            staged_commit = staged_commit or self._stage_import(lines_df, line_break)
            if self.store.publish(
                staged_commit._replace(number=commit_number, label=IMPORT_LABEL)
            ):
                return self

    def add(self, contacts_df: DataFrame, label: str = "") -> DataFrame:
        """Append each distinct ``email`` missing from its site's ledger, and return the new rows read from storage.

        Among duplicates, the first row ordered by the other columns is kept. A value that a concurrent writer commits
        first is neither stored nor returned. A subsequent compaction failure does not fail the call: the values are
        already committed, so a retry would never report them as new.
        """
        snapshot = self.view()
        commit = self.commit(
            self.prepare(contacts_df, snapshot, next_number(snapshot.commits), label)
        )
        wait([self.fold_in_background()])
        appended_df = self.store.load([commit]).withColumnRenamed("value", "email")
        return appended_df.select(
            *(name for name in contacts_df.columns if name in appended_df.columns)
        )

    def prepare(
        self,
        contacts_df: DataFrame,
        known_values: DataFrame | LedgerView,
        commit_number: int,
        label: str = "",
    ) -> Commit:
        """Stage values not in ``known_values``, which must include all matches committed before ``commit_number``."""
        new_df = new_values(
            contacts_df.withColumnRenamed("email", "value"), known_values, "value"
        )
        if self.store.format == "text":
            observation = Observation()
            has_line_break = F.col("value").rlike(LINE_BREAK_PATTERN)
            new_df = materialize(
                new_df.observe(observation, F.count_if(has_line_break).alias("broken"))
            )
            if observation.get["broken"]:
                self._set_aside(new_df.filter(has_line_break))
            new_df = new_df.filter(~has_line_break).hint("rebalance", "site_id")
        elif isinstance(known_values, LedgerView) and known_values.has_buckets:
            # Without a rebalance, a bucketed join would write one small file per bucket.
            new_df = new_df.hint("rebalance")
        output_df = new_df.withColumn("writer", F.lit(self.writer).cast("string"))
        return self.store.stage(output_df, label)._replace(number=commit_number)

    def commit(self, staged_commit: Commit) -> Commit:
        """Publish a commit staged by :meth:`prepare`, excluding values that concurrent writers have added since."""
        return self._publish_new(self.store, staged_commit)

    def fold(self) -> bool:
        """Compact accumulated appends into one commit if compaction is due. Imported rows are not rewritten.

        Writers and streams are not blocked. Returns whether this call compacted anything, as a concurrent one may win.
        """
        commits = self._due_for_folding()
        return bool(commits) and self.store.swap(
            commits,
            self._stage_sized(self.store.load(commits), _total_size(commits)),
            FOLD,
        )

    def fold_in_background(self) -> Future:
        """Start :meth:`fold` unless it is already running. A failed compaction loses no data, so it is only logged."""
        if self._folding is None or self._folding.done():
            pool = ThreadPoolExecutor(1, "ledger-fold")
            self._folding = pool.submit(self.fold)
            self._folding.add_done_callback(_log_compaction_failure)
            pool.shutdown(wait=False)
        return self._folding

    def compact(self, sites_df: DataFrame) -> DataFrame:
        """Rewrite the ledger, keeping the first row per site and value and dropping blank or blocked values.

        Returns the retained rows with their ``repeats_dropped`` counts. Concurrent appends are left unchanged.
        """
        duplicate_count = (F.count("*") - 1).alias("repeats_dropped")
        for _ in attempts(self.store.path):
            live_commits = self.store.live_commits()
            valid_df = exclude_values(
                self.store.load(live_commits).filter(F.col("value") != ""),
                "value",
                sites_df,
            )
            if self.store.format == "text":
                deduplicated_df = materialize(
                    valid_df.groupBy(*KEY_COLUMNS).agg(duplicate_count)
                )
            else:
                order_by = [F.col("line_id").isNull(), "line_id"]
                deduplicated_df = materialize(
                    pick_per_key(
                        valid_df, KEY_COLUMNS, order_by, duplicate_count, last=False
                    )
                )
            if self.store.swap(
                live_commits,
                self._stage_sized(deduplicated_df, stored_bytes(deduplicated_df)),
            ):
                return deduplicated_df
            delete_materialized(deduplicated_df)

    def _publish_new(self, store: Store, staged_commit: Commit) -> Commit:
        for _ in attempts(store.path):
            if store.publish(staged_commit):
                return staged_commit
            commit_count = store.commit_count()
            if concurrent_commits := store.missed(staged_commit.number, commit_count):
                staged_df = store.load([staged_commit])
                remaining_df = LedgerView(
                    store, concurrent_commits, self.layout
                ).drop_known(staged_df, "value")
                if conflict_count := staged_df.count() - remaining_df.count():
                    log.info(
                        "Other writers have just added %d of the values for %s",
                        conflict_count,
                        store.path,
                    )
                    staged_commit = store.stage(remaining_df, staged_commit.label)
            staged_commit = staged_commit._replace(number=commit_count)

    def _stage_import(self, lines_df: DataFrame, line_break: str) -> Commit:
        if "line_id" not in lines_df.columns:
            lines_df = lines_df.withColumn("line_id", F.monotonically_increasing_id())
        if self.store.format == "text":
            order_by = ["site_id", "line_id"]
            has_line_break = F.col("value").rlike(line_break)
            if not lines_df.filter(has_line_break).isEmpty():
                self._set_aside(lines_df.filter(has_line_break))
            return self.store.stage(
                lines_df.filter(~has_line_break)
                .repartitionByRange(*order_by)
                .sortWithinPartitions(*order_by)
            )
        if stored_bytes(lines_df) <= self.layout.loose_bytes:
            return self.store.stage(lines_df)
        # The planner overestimates anything but a direct file scan, and the bucket count depends on the actual size.
        materialized_df = materialize(lines_df)
        staged_commit = self._stage_sized(
            materialized_df, stored_bytes(materialized_df), has_repeats=True
        )
        delete_materialized(materialized_df)
        return staged_commit

    def _stage_sized(
        self, lines_df: DataFrame, size_bytes: int, has_repeats: bool = False
    ) -> Commit:
        num_buckets = (
            self.layout.bucket_count(size_bytes)
            if self.store.format == "parquet"
            else 0
        )
        add_fingerprints = (
            buckets.with_spread_fingerprints
            if has_repeats
            else buckets.with_fingerprints
        )

        def write_bucketed(df: DataFrame, folder: str) -> None:
            buckets.write_buckets(
                add_fingerprints(df), folder, num_buckets, self.layout
            )

        if num_buckets:
            return self.store.stage(lines_df, write=write_bucketed)._replace(
                buckets=num_buckets
            )
        return self.store.stage(lines_df.hint("rebalance", "site_id"))

    def _due_for_folding(self) -> list[Commit]:
        if self.store.format == "text":
            return []
        append_commits = [
            commit
            for commit in self.store.live_commits()
            if commit.label != IMPORT_LABEL
        ]
        candidates = worth_folding(append_commits)
        unbucketed_commits = [commit for commit in append_commits if not commit.buckets]
        if _total_size(unbucketed_commits) > self.layout.loose_bytes:
            return [
                commit
                for commit in append_commits
                if commit in candidates or commit in unbucketed_commits
            ]
        return candidates if len(candidates) >= self.layout.fold_after else []

    def _set_aside(self, invalid_df: DataFrame) -> None:
        snapshot = LedgerView(
            self.quarantine, self.quarantine.live_commits(), self.layout
        )
        staged_commit = self.quarantine.stage(
            new_values(invalid_df.select(*KEY_COLUMNS), snapshot, "value")
        )
        self._publish_new(
            self.quarantine,
            staged_commit._replace(number=next_number(snapshot.commits)),
        )


def _total_size(commits: Sequence[Commit]) -> int:
    return sum(commit.size for commit in commits)


def _log_compaction_failure(folding: Future) -> None:
    if error := folding.exception():
        log.warning(
            "Folding the ledger failed, and is tried again after the next append",
            exc_info=error,
        )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain text ledgers partitioned into ``site_id=N`` directories. Lines may end in LF, CRLF or CR.

    A missing directory yields an empty ledger. Any other read error fails the job, since treating an unreadable
    ledger as empty would record all its contacts again.
    """
    if not files.has_data(spark, folder):
        return create_empty_df(spark, LINE_SCHEMA)
    reader = spark.read.schema(LINE_SCHEMA).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return reader.text(folder).select("site_id", "value")


def describe_ledger_files(sites_df: DataFrame, folder: str) -> DataFrame:
    """Report whether each site has a text ledger, with its total, blank, distinct and duplicate line counts."""
    spark = sites_df.sparkSession
    lines_df = read_ledger(spark, folder)
    partition_names = (
        name
        for name in files.list_names(spark, folder)
        if re.fullmatch(r"site_id=-?\d+", name)
    )
    site_ids_with_data = {
        int(name.removeprefix("site_id="))
        for name in partition_names
        if files.has_data(spark, f"{folder}/{name}")
    }
    is_blank = F.col("value") == ""
    counts_df = (
        lines_df.groupBy("site_id", "value")
        .count()
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(F.when(is_blank, F.col("count"))).alias("blank_lines"),
            F.count_if(~is_blank).alias("distinct_values"),
            F.sum(F.when(~is_blank, F.col("count") - 1)).alias("repeated_lines"),
        )
    )
    site_flags_df = sites_df.select(
        "site_id", F.col("site_id").isin(sorted(site_ids_with_data)).alias("has_ledger")
    )
    return site_flags_df.join(counts_df, "site_id", "left").fillna(0)
