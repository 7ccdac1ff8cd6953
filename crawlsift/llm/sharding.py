"""Shuffle rows uniformly into shards of exactly equal size, without a global sort.

Implements the algorithm from Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003):

1. permute each input partition (a *block*) locally;
2. sample the communication matrix, which holds the number of rows each block sends to each shard, from the
   multivariate hypergeometric distribution implied by a uniform permutation;
3. assign consecutive row ranges of each block to shard 0, shard 1 and so on, according to the matrix;
4. permute each shard.

The matrix is sampled in Spark expressions by recursively bisecting the blocks and shards, so it is never collected.
Each shard is permuted in hash buckets (*lanes*) no larger than a block, so a few large shards still use many tasks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.columns import (
    bind_once,
    make_struct,
    cumulative_sum,
    total,
    deterministic_uniform,
)
from crawlsift.llm.frames import stored, unwrap_rows, wrap_rows
from crawlsift.operators.skew import join_small_table

# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition id in the high bits.
ROW_BITS = 33
LANES_PER_BLOCK = 8
SPLIT_LEVELS_PER_STAGE = 8


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both contiguous from 0. Shard sizes differ by at most one.

    Assignment ignores row contents, so nulls, empty or long texts and duplicates get no special handling. With fewer
    rows than shards, the last shards are empty. The result is deterministic for a given seed and input partitioning.
    ``shard`` and ``slot`` overwrite input columns of the same name, and empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # Materialize the blocks so that counting and shard assignment see the same ranks even if tasks are retried.
    permuted = stored(
        wrap_rows(
            df,
            F.xxhash64(
                F.lit(seed), F.lit("block"), F.monotonically_increasing_id()
            ).alias("key"),
        )
        .sortWithinPartitions("key")
        .select("row", F.monotonically_increasing_id().alias("place"))
    ).withColumns(
        {"block": F.shiftright("place", ROW_BITS), "rank": F.col("place") % 2**ROW_BITS}
    )
    block_sizes = stored(permuted.groupBy("block").agg(F.count("*").alias("n_rows")))
    n_blocks, max_block_size = block_sizes.agg(F.count("*"), F.max("n_rows")).first()

    key = F.xxhash64(F.lit(seed), F.lit("shard"), "place")
    lanes_per_shard = math.ceil(max(n_blocks, 1) * LANES_PER_BLOCK / shards)
    sharded = _assign_shards(
        permuted,
        communication_matrix(block_sizes, shards, seed),
        stride=math.ceil((max_block_size or 1) / shards),
    )
    return unwrap_rows(
        _assign_slots(
            sharded.withColumns(
                {"key": key, "lane": F.pmod(key, F.lit(lanes_per_shard))}
            )
        ),
        "shard",
        "slot",
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Shuffle rows into a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    shuffled = shuffle_into_shards(df, shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_shards(permuted: DataFrame, matrix: DataFrame, stride: int) -> DataFrame:
    """Assign each row a ``shard`` by rank range. Binning ranks by ``stride`` turns the range join into an equi-join."""
    first = F.col("first")
    last = F.col("first") + F.col("n_rows") - 1
    ranges = stored(
        matrix.withColumn(
            "stride",
            F.explode(F.sequence(F.floor(first / stride), F.floor(last / stride))),
        )
    )
    joined = join_small_table(
        permuted.withColumn("stride", F.floor(F.col("rank") / stride)),
        ranges,
        ["block", "stride"],
    )
    return joined.filter(F.col("rank").between(first, last)).select(
        "row", "place", "shard"
    )


def _assign_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, ordered by lane and key within each shard. Lane sizes are counted without reading row payloads."""
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    lane_offsets = (
        sharded.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", offset.alias("before"))
    )
    ranked = sharded.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("key")),
    )
    return ranked.join(lane_offsets, ["shard", "lane"]).withColumn(
        "slot", F.col("before") + F.col("number") - 1
    )


def communication_matrix(
    block_sizes: DataFrame, shards: int, seed: int = 0
) -> DataFrame:
    """Sample the row count (``n_rows``, never 0) and start rank (``first``) that each ``block`` sends to each ``shard``.

    ``block_sizes`` has ``block`` and ``n_rows`` columns, and is small: about one row per Spark task.
    """
    row_count = total(F.col("blocks.n_rows"))
    shard_sizes = F.transform(
        F.array_repeat(row_count, shards),
        lambda n_rows, shard: F.floor((n_rows + shards - 1 - shard) / shards),
    )
    groups = block_sizes.agg(
        F.sort_array(F.collect_list(F.struct("block", "n_rows"))).alias("blocks")
    )
    groups = groups.filter(F.size("blocks") > 0).withColumn("room", shard_sizes)

    halves = F.inline(_bisect_blocks(F.col("blocks"), F.col("room"), shards, seed))
    for depth in range(_split_depth(block_sizes.count())):
        if depth and depth % SPLIT_LEVELS_PER_STAGE == 0:
            groups = groups.repartition(
                block_sizes.sparkSession.sparkContext.defaultParallelism
            )
        groups = groups.select(halves)

    cells = F.zip_with(
        "room",
        cumulative_sum(F.col("room")),
        lambda n_rows, end: make_struct(n_rows=n_rows, first=end - n_rows),
    )
    matrix = groups.select(
        F.col("blocks")[0].block.alias("block"),
        F.posexplode(cells).alias("shard", "cell"),
    )
    return matrix.select("block", "shard", "cell.*").filter("n_rows > 0")


def _split_depth(count: int) -> int:
    return max(count - 1, 1).bit_length()


def _split_in_half(items: Column) -> tuple[Column, Column]:
    mid = F.shiftright(F.size(items), 1)
    return F.slice(items, 1, mid), F.slice(items, mid + 1, F.size(items) - mid)


def _bisect_blocks(
    blocks: Column, capacities: Column, shards: int, seed: int
) -> Column:
    """Split a group of blocks in half and randomly divide its per-shard ``capacities`` between the halves."""
    left, right = _split_in_half(blocks)

    def build_halves(left_capacities: Column) -> Column:
        right_capacities = F.zip_with(
            capacities, left_capacities, lambda capacity, used: capacity - used
        )
        return F.array(
            make_struct(blocks=left, room=left_capacities),
            make_struct(blocks=right, room=right_capacities),
        )

    key = F.xxhash64(F.lit(seed), blocks[0].block, F.size(blocks))
    halves = bind_once(
        _multivariate_hypergeometric(total(left.n_rows), capacities, shards, key),
        build_halves,
    )
    return F.when(F.size(blocks) > 1, halves).otherwise(
        F.array(make_struct(blocks=blocks, room=capacities))
    )


def _multivariate_hypergeometric(
    draws: Column, capacities: Column, shards: int, key: Column
) -> Column:
    """Sample ``draws`` slots without replacement from the shard ``capacities`` and return the count per shard."""

    def split_node(node: Column) -> Column:
        left, right = _split_in_half(node.room)

        def build_children(left_draws: Column) -> Column:
            return F.array(
                make_struct(
                    draws=left_draws, room=left, key=F.xxhash64(node.key, F.lit("left"))
                ),
                make_struct(
                    draws=node.draws - left_draws,
                    room=right,
                    key=F.xxhash64(node.key, F.lit("right")),
                ),
            )

        capacity_totals = make_struct(left=total(left), right=total(right))
        left_draws = bind_once(
            capacity_totals,
            lambda totals: hypergeometric(
                node.draws, totals.left, totals.right, node.key
            ),
        )
        return F.when(
            F.size(node.room) > 1, bind_once(left_draws, build_children)
        ).otherwise(F.array(node))

    levels = F.sequence(F.lit(1), F.lit(_split_depth(shards)))
    initial = F.array(make_struct(draws=draws, room=capacities, key=key))
    return F.aggregate(
        levels, initial, lambda nodes, _: F.flatten(F.transform(nodes, split_node))
    ).draws


def hypergeometric(draws: Column, n_good: Column, n_bad: Column, key: Column) -> Column:
    """Sample the number of good items among ``draws`` items taken without replacement, seeded by ``key``.

    Uses weighted reservoir sampling over the outcomes in ascending order. Tail outcomes with a combined probability
    below 1e-19 are skipped, so the cost is O(sqrt(draws)).
    """
    mean = draws.cast("double") * n_good / F.greatest(n_good + n_bad, F.lit(1))
    margin = 10 * F.sqrt(mean) + 30
    lower = F.greatest(F.lit(0), draws - n_bad, F.floor(mean - margin))
    upper = F.least(draws, n_good, F.ceil(mean + margin))

    def update_sample(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            k.cast("double")
            * (n_bad - draws + k)
            / ((n_good - k + 1).cast("double") * (draws - k + 1))
        )
        inverse_prob = 1 + acc.one_in * pmf_ratio
        return make_struct(
            one_in=inverse_prob,
            pick=F.when(deterministic_uniform(key, k) * inverse_prob < 1, k).otherwise(
                acc.pick
            ),
        )

    reservoir = F.aggregate(
        F.sequence(lower + 1, upper),
        make_struct(one_in=F.lit(1.0), pick=lower),
        update_sample,
    )
    return F.when(lower < upper, reservoir.pick).otherwise(lower)
