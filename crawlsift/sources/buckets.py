"""Bucketed storage for large ledgers, so that lookups never shuffle the ledger.

Ledger lines are bucketed and sorted by a *fingerprint* (a hash of site and value), with a Bloom filter on the
fingerprint in every row group. A large batch is partitioned the same way and joined bucket by bucket. A small batch is
pushed down as an IN predicate, which prunes buckets and skips the row groups whose Bloom filters don't match.
Fingerprints only locate candidate rows: values are always compared in full.
"""

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import files
from crawlsift.operators.skew import BROADCAST_BYTES, skew_join
from crawlsift.scratch import load_via_catalog, save_bucketed

KEY_COLUMNS = ["site_id", "value"]
FINGERPRINT_COLUMN = "fingerprint"
# Spark allows up to 100,000 buckets per table. Once MAX_BUCKETS is reached, buckets grow past the target size.
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536


@dataclass(frozen=True)
class LedgerLayout:
    """Compaction and storage settings for a Parquet ledger. They do not affect query results.

    Appends are fast, unbucketed writes without Bloom filters. Compaction runs once ``fold_after`` writes of similar
    size accumulate or the unbucketed writes exceed ``loose_bytes``. Anything larger than that is written in buckets
    of about ``bucket_bytes``, with ``group_lines`` rows per row group. Up to ``max_probes`` values are looked up by
    fingerprint, and ``false_alarms`` is the false positive rate of each row group's Bloom filter.
    """

    fold_after: int = 8
    loose_bytes: int = BROADCAST_BYTES
    bucket_bytes: int = 128 * 1024 * 1024
    group_lines: int = 100_000
    max_probes: int = 10_000
    false_alarms: float = 1e-5

    def bucket_count(self, size_bytes: int) -> int:
        """Return the bucket count for a write of ``size_bytes``: a power of two, or 0 if it can stay unbucketed."""
        if size_bytes <= self.loose_bytes:
            return 0
        return min(
            2 ** ceil(log2(max(size_bytes / self.bucket_bytes, MIN_BUCKETS))),
            MAX_BUCKETS,
        )

    @property
    def parquet_options(self) -> dict[str, str]:
        return {
            "parquet.block.row.count.limit": str(self.group_lines),
            f"parquet.enable.dictionary#{FINGERPRINT_COLUMN}": "false",
            f"parquet.bloom.filter.enabled#{FINGERPRINT_COLUMN}": "true",
            f"parquet.bloom.filter.expected.ndv#{FINGERPRINT_COLUMN}": str(
                self.group_lines
            ),
            f"parquet.bloom.filter.fpp#{FINGERPRINT_COLUMN}": str(self.false_alarms),
        }


def with_fingerprints(lines: DataFrame) -> DataFrame:
    """Add the fingerprint column. Intended for rows that are unique by ``site_id`` and ``value``."""
    return lines.withColumn(
        FINGERPRINT_COLUMN, F.xxhash64(F.col("site_id").cast("bigint"), "value")
    )


def with_spread_fingerprints(lines: DataFrame) -> DataFrame:
    """Add fingerprints to imported lines, which may be heavily skewed toward one value.

    Lookups only need the first line per key, so duplicates are hashed by ``line_id`` to spread them across buckets.
    """
    key_stats = lines.groupBy(*KEY_COLUMNS).agg(
        F.min("line_id").alias("_first"), F.count("*").alias("_lines")
    )
    fingerprinted = with_fingerprints(
        skew_join(lines, key_stats.filter("_lines > 1"), KEY_COLUMNS)
    )
    spread_fingerprint = F.when(
        F.col("line_id") > F.col("_first"), F.xxhash64("line_id")
    ).otherwise(F.col(FINGERPRINT_COLUMN))
    return fingerprinted.select(
        *lines.columns, spread_fingerprint.alias(FINGERPRINT_COLUMN)
    )


def write_buckets(
    lines: DataFrame, path: str, count: int, layout: LedgerLayout
) -> None:
    """Write fingerprinted ledger lines as one sorted file per bucket."""
    writer = (
        lines.repartition(count, FINGERPRINT_COLUMN)
        .write.bucketBy(count, FINGERPRINT_COLUMN)
        .sortBy(FINGERPRINT_COLUMN)
    )
    save_bucketed(lines.sparkSession, writer.options(**layout.parquet_options), path)


def read_buckets(spark: SparkSession, path: str, count: int) -> DataFrame:
    """Read fingerprints, sites and values from ``path``, exposing the bucketing and sort order to the planner."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    table_ddl = f"""({FINGERPRINT_COLUMN} bigint, site_id bigint, value string) USING parquet
        CLUSTERED BY ({FINGERPRINT_COLUMN}) SORTED BY ({FINGERPRINT_COLUMN}) INTO {count} BUCKETS LOCATION '{location}'"""
    return load_via_catalog(
        spark, lambda name: spark.sql(f"CREATE TABLE {name} {table_ddl}")
    )


def build_fingerprint_filter(fingerprints: list[int]) -> Column:
    """Build an IN predicate for bucket pruning and Parquet Bloom filters. Using SQL text takes only one JVM call."""
    return F.expr(
        f"{FINGERPRINT_COLUMN} IN ({', '.join(f'{fingerprint}L' for fingerprint in fingerprints) or 'NULL'})"
    )


def anti_join_buckets(
    candidates: DataFrame, bucketed_ledger: DataFrame, count: int
) -> DataFrame:
    """Return the fingerprinted ``candidates`` missing from ``bucketed_ledger``. Only ``candidates`` is shuffled."""
    lines = bucketed_ledger.toDF(
        *(f"_line_{name}" for name in bucketed_ledger.columns)
    ).hint("merge")
    # Use between() because equalities would become join keys, and keys beyond the bucket column shuffle both sides.
    key_conditions = [
        F.col(name).between(F.col(f"_line_{name}"), F.col(f"_line_{name}"))
        for name in KEY_COLUMNS
    ]
    fingerprint_matches = F.col(FINGERPRINT_COLUMN) == F.col(
        f"_line_{FINGERPRINT_COLUMN}"
    )
    return candidates.repartition(count, FINGERPRINT_COLUMN).join(
        lines, [fingerprint_matches, *key_conditions], "left_anti"
    )
