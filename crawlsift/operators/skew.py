"""Skew-resistant joins, aggregations and fan-outs for data with hot keys."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crawlsift.functions.text import ColumnOrName
from crawlsift.scratch import materialize

# Thresholds for copying data to every executor. Above its threshold, each operation falls back to a shuffle.
BROADCAST_BYTES = 8 * 1024 * 1024
BROADCAST_ROWS = 2_000_000
INLINE_VALUES = 1_000
MAX_RANGES = 32
# Enough tasks per core to keep a straggler from delaying its stage.
TASKS_PER_CORE = 4


def pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *extra_aggs: Column,
    last: bool = True,
) -> DataFrame:
    """Return the last (or first) row per key according to ``order``, along with any ``extra_aggs``.

    Unlike a ranking window, this uses partial aggregation, so a hot key shuffles only one row per task.
    """
    agg_func = F.max_by if last else F.min_by
    value_cols = [name for name in rows.columns if name not in keys]
    grouped_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row"), *extra_aggs
    )
    return grouped_df.select(*keys, "_row.*", *grouped_df.columns[len(keys) + 1 :])


def count_per_key(key: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per key, with one column per named DataFrame. Uses a single aggregate instead of chained joins."""
    tagged_dfs = (
        df.select(key, F.lit(name).alias("_source")) for name, df in sources.items()
    )
    counts = (F.count_if(F.col("_source") == name).alias(name) for name in sources)
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(key).agg(*counts)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle,
    which is not true of a table just grouped by the same keys. Prepending a hash to the join keys forces a separate
    shuffle on both sides and gives the sort a prefix that distinguishes URLs.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    joined_df = rows.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined_df.drop("_hash")


def skew_join_nullable(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Apply a left :func:`skew_join` to materialized rows with many null keys. Null-key rows bypass the join."""
    joined_df = skew_join(rows.filter(F.col(key).isNotNull()), lookup_df, [key])
    return joined_df.unionByName(
        rows.filter(F.col(key).isNull()), allowMissingColumns=True
    )


def stored_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a stored table, based on its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a stored table is small enough to broadcast."""
    return stored_bytes(df) <= BROADCAST_BYTES


def join_small_table(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a stored settings table, using a broadcast join if it is small and :func:`skew_join` otherwise."""
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(rows, lookup_df, keys, how)


def broadcast_if_few(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to fixed-width rows if ``row_count`` is within the threshold. Larger inputs are shuffled."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def narrow_to(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter a large history table at scan time to the keys in a small, materialized batch.

    Only key hashes are broadcast, so false positives are possible, and a large batch disables the filter. The caller
    must still do the exact join; this only reduces how much history that join shuffles.
    """
    if batch.count() > BROADCAST_ROWS:
        return history
    key_hashes = batch.select(F.xxhash64(*keys).alias("_wanted"))
    return history.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def prune_to_nearby_slots(
    history: DataFrame, batch: DataFrame, column: str, reach: int = 0
) -> DataFrame:
    """Prune history rows, and thus files, whose time slot is more than ``reach`` from every slot in a stored batch.

    If the slots form more than ``MAX_RANGES`` disjoint ranges, the closest are merged, which can only keep more rows.
    """
    slots = (
        batch.select(column)
        .distinct()
        .agg(F.sort_array(F.collect_list(column)))
        .first()[0]
    )
    gaps = sorted(pairwise(slots), key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [
            *slots[:1],
            *(bound for gap in gaps if gap[1] - gap[0] > 1 for bound in gap),
            *slots[-1:],
        ]
    )
    predicates = (
        F.col(column).between(start - reach, end + reach)
        for start, end in batched(bounds, 2)
    )
    return history.filter(reduce(operator.or_, predicates, F.lit(False)))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a wide table on an integer key. The table must be read directly from Parquet files.

    A key-only scan selects the row to keep by file and row index. If few keys have duplicates, the wide columns
    are then read once and never shuffled.
    """
    indexed_df = df.withColumn(
        "_place", F.array(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    )
    key_stats = indexed_df.groupBy(key).agg(
        F.min("_place").alias("_chosen"), F.count("*").alias("_copies")
    )
    duplicate_keys = materialize(key_stats.filter("_copies > 1").drop("_copies"))
    if (duplicate_key_count := duplicate_keys.count()) > BROADCAST_ROWS:
        return df.dropDuplicates([key])
    deduped_df = indexed_df.join(F.broadcast(duplicate_keys), key, "left").filter(
        "_chosen IS NULL OR _chosen = _place"
    )
    return deduped_df.select(df.columns) if duplicate_key_count else df


def repartition_if_few_splits(
    table: DataFrame, rows: DataFrame | None = None
) -> DataFrame:
    """Repartition a stored table, or a subset of its ``rows``, across all cores if it has too few input splits."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    rows = table if rows is None else rows
    return (
        rows.repartition(parallelism)
        if 2 * table.rdd.getNumPartitions() <= parallelism
        else rows
    )


def parallelize_scan(df: DataFrame, key: str) -> DataFrame:
    """Scan a stored table that has few splits with several tasks per split, each keeping one hash bucket of keys.

    This avoids a shuffle when balancing work that costs far more than the scan and is concentrated in a few files.
    """
    if is_broadcastable(df):
        return df
    target_tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(
        ceil(target_tasks / max(df.rdd.getNumPartitions(), 1)), TASKS_PER_CORE
    )
    return reduce(
        DataFrame.union,
        (df.filter(_hash_salt([key], num_buckets) == i) for i in range(num_buckets)),
    )


def explode_choices(
    rows: DataFrame, choices: DataFrame, column: str, only_if: Column | None = None
) -> DataFrame:
    """Cross join rows with the distinct values of a short list, such as the search keywords.

    Rows that fail ``only_if`` appear once, with a null value. Up to ``INLINE_VALUES`` values are inlined as literals
    to avoid a shuffle. Longer lists use a salted join between blocks of that size and evenly sized buckets of rows.
    """
    choices, condition = choices.select(column), (
        F.lit(True) if only_if is None else only_if
    )
    collected_values = [row[0] for row in choices.take(INLINE_VALUES + 1)]
    if len(collected_values) <= INLINE_VALUES:
        values = F.when(
            condition, F.lit(list(dict.fromkeys(collected_values)))
        ).otherwise(F.lit([None]))
        return rows.withColumn(
            column, F.explode(values.cast(ArrayType(choices.schema[column].dataType)))
        )

    passthrough_df, rows, choices = (
        rows.filter(~condition),
        rows.filter(condition),
        choices.distinct(),
    )
    num_blocks = choices.count() // INLINE_VALUES + 1
    num_buckets = rows.sparkSession.sparkContext.defaultParallelism
    salted_rows = rows.select(
        "*",
        _hash_salt(rows.columns, num_buckets).alias("_share"),
        _explode_salts(num_blocks).alias("_block"),
    )
    salted_choices = choices.select(
        "*",
        _hash_salt([column], num_blocks).alias("_block"),
        _explode_salts(num_buckets).alias("_share"),
    )
    expanded_df = salted_rows.join(salted_choices, ["_share", "_block"]).drop(
        "_share", "_block"
    )
    return expanded_df.unionByName(passthrough_df, allowMissingColumns=True)


def _hash_salt(columns: Sequence[str], num_salts: int) -> Column:
    return F.pmod(F.hash(*columns), F.lit(num_salts))


def _explode_salts(num_salts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
