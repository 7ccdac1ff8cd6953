"""Cluster near-duplicate documents with MinHash LSH, without enumerating all pairs within a bucket.

1. Sketch every document in one scan. Documents with identical shingle sets collapse into a single *node*.
2. Bucket the nodes by LSH band and pair each only with its bucket's smallest node. Filter the pairs by signature,
   verify each node's best candidates on the full sets, and find connected components with large-star/small-star.
3. Skip buckets contained in a single component and resolve the rest exactly. Prune nodes with too many unique shingles
   to match anything. Replace buckets too large for one task with buckets keyed by their nodes' rarest shingles (prefix
   filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
4. Compare the remaining nodes in blocks. A node is replicated to another block only if it shares a bucket with a node
   of a different component there, so a long chain of overlapping texts costs a few comparisons per text. Each task
   emits only spanning edges.

The result is the connected components of all truly similar pairs that share a band. Texts are never shuffled as long as
their ids can be broadcast, and shingle sets are materialized only for nodes that share a bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm import minhash
from crawlsift.llm.arrays import to_list_array, iter_text_chunks
from crawlsift.llm.columns import document_id, text_or_empty
from crawlsift.llm.components import connected_components
from crawlsift.llm.frames import (
    fits_single_task,
    stored,
    unwrap_rows,
    add_group_aggregate,
    wrap_rows,
)
from crawlsift.llm.minhash import MinHashConfig
from crawlsift.operators.ordered import range_partition_rows
from crawlsift.operators.skew import skew_join, join_small_table

# Weight budget per block, where a node's weight is its shingle count plus NODE_WEIGHT.
# This bounds both the shingle sets and the comparison matrix held by a task.
BLOCK_WEIGHT = 2_000_000
NODE_WEIGHT = 2_000
# Shingling uses roughly twenty times the memory of the input text.
CHUNK_BYTES = 2 * 1024 * 1024
ROW_KEY = ["doc_id", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that document.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts that are null or contain no words have no
    shingles and never match; long texts are not truncated. Rows with the same id count as one document, represented by
    the text with the greatest hash. Rows with a null id are excluded, and other columns are ignored. Empty input
    produces empty output.
    """
    return _assign_components(docs, settings, block_weight).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per document kept by :func:`find_near_duplicates`, plus all rows with a null id, unchanged."""
    duplicates = stored(
        _assign_components(docs, settings, block_weight)
        .filter("NOT kept OR n_rows > 1")
        .select(*ROW_KEY, "kept")
    )
    rows = wrap_rows(
        docs, document_id(), F.xxhash64(text_or_empty()).alias("text_hash")
    )
    deduplicated_df = join_small_table(rows, duplicates, ["doc_id"], "left_anti")
    repeated_keys = duplicates.filter("kept")
    if not repeated_keys.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            join_small_table(rows, repeated_keys, ROW_KEY, "left_semi").dropDuplicates(
                ROW_KEY
            )
        )
    return unwrap_rows(deduplicated_df)


def _assign_components(
    docs: DataFrame, settings: MinHashConfig, block_weight: int
) -> DataFrame:
    texts = docs.select(document_id(), text_or_empty().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = stored(_build_sketch_table(texts, settings))
    unique_docs = stored(
        sketches.groupBy("doc_id")
        .agg(
            F.max(F.struct("text_hash", "n_shingles", "digest")).alias("chosen"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "chosen.*", "n_rows")
    )
    representatives = (
        unique_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"))
    )
    unique_sketches = sketches.select("digest", "bands", "signature").dropDuplicates(
        ["digest"]
    )
    nodes = stored(
        representatives.join(unique_sketches, "digest").select(
            F.col("first.doc_id").alias("node"),
            "first.text_hash",
            "digest",
            "bands",
            "signature",
        )
    )

    assigned_df = skew_join(unique_docs, nodes.select("digest", "node"), ["digest"])
    assigned_df = join_small_table(
        assigned_df, _find_components(texts, nodes, settings, block_weight), ["node"]
    )
    component_id = F.coalesce("root", "node", "doc_id")
    return assigned_df.withColumns(
        {"component_id": component_id, "kept": component_id == F.col("doc_id")}
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, settings: MinHashConfig, block_weight: int
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted."""
    members = stored(
        _filter_mixed_buckets(
            nodes.select("node", F.explode("bands").alias("bucket")), "node"
        )
    )
    candidates = stored(
        nodes.select("node", "text_hash", "signature").join(
            members.select("node").distinct(), "node"
        )
    )
    candidate_keys = candidates.select(F.col("node").alias("doc_id"), "text_hash")
    sets = stored(
        _build_shingle_table(
            join_small_table(texts, candidate_keys, ROW_KEY, "left_semi"), settings
        )
    )
    roots = connected_components(
        _verify_pairs(
            _select_candidate_pairs(members, candidates, settings), sets, settings
        )
    )

    labeled_df = join_small_table(members, roots, ["node"]).select(
        "bucket", "node", F.coalesce("root", "node").alias("root")
    )
    unresolved_df = stored(_filter_mixed_buckets(labeled_df, "root"))
    if not unresolved_df.isEmpty():
        matchable_nodes = _filter_matchable_nodes(
            sets.join(unresolved_df.select("node").distinct(), "node"), settings
        )
        remaining_df = join_small_table(
            unresolved_df.drop("leader"), matchable_nodes, ["node"], "inner"
        )
        unresolved_df = _split_oversized_buckets(
            stored(_filter_mixed_buckets(remaining_df, "root")),
            sets,
            settings,
            block_weight,
        )
    if unresolved_df.isEmpty():
        return roots
    edges = stored(
        _compare_blocks(
            _route_to_host_blocks(
                unresolved_df, _assign_blocks(unresolved_df, block_weight)
            ),
            sets,
            settings,
        )
    )
    return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _build_sketch_table(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            yield pa.record_batch(
                {name: chunk[name] for name in ROW_KEY}
                | minhash.compute_sketches(chunk["text"], settings)
            )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _build_shingle_table(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            shingles, sizes = minhash.build_shingle_sets(
                chunk["text"], settings.shingle_words
            )
            shingle_lists = to_list_array(shingles.view(np.int64), sizes)
            yield pa.record_batch(
                {"node": chunk["doc_id"], "size": sizes, "shingles": shingle_lists}
            )

    return texts.mapInArrow(
        shingle_batches, "node long, size long, shingles array<long>"
    ).dropDuplicates(["node"])


def _filter_mixed_buckets(members: DataFrame, label: str) -> DataFrame:
    """Keep the members of buckets with multiple distinct labels, adding each bucket's smallest node as ``leader``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), (F.min(label) < F.max(label)).alias("mixed")
    )
    return join_small_table(
        members, stored(bucket_stats.filter("mixed").drop("mixed")), ["bucket"], "inner"
    )


def _select_candidate_pairs(
    members: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Pair each node with its smallest and best-matching leaders among those with sufficient signature agreement."""
    pairs = members.filter("node != leader").select("node", "leader").distinct()
    pairs = _join_pair_values(pairs, nodes.select("node", "signature"))
    agreement = F.arrow_udf(minhash.agreement, "int").asNondeterministic()(
        "of_node", "of_leader"
    )
    eligible_pairs = pairs.withColumn("agreement", agreement).filter(
        F.col("agreement") >= settings.least_agreement
    )
    best_leader = F.min_by("leader", F.struct(-F.col("agreement"), "leader"))
    selected_leaders = eligible_pairs.groupBy("node").agg(
        F.array_distinct(F.array(F.min("leader"), best_leader)).alias("leaders")
    )
    return selected_leaders.select("node", F.explode("leaders").alias("leader"))


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    intersection_size = F.size(F.array_intersect("of_node", "of_leader"))
    size_sum = F.size("of_node") + F.size("of_leader")
    is_similar = _meets_jaccard_threshold(
        intersection_size.cast("long"), size_sum.cast("long"), settings.percent
    )
    return (
        _join_pair_values(pairs, sets.select("node", "shingles"))
        .filter(is_similar)
        .select("node", "leader")
    )


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    for endpoint in ("node", "leader"):
        pairs = skew_join(
            pairs, node_values.toDF(endpoint, f"of_{endpoint}"), [endpoint], "inner"
        )
    return pairs


def _meets_jaccard_threshold[Numbers: (Column, np.ndarray)](
    intersection_size: Numbers, size_sum: Numbers, percent: int
) -> Numbers:
    """Check ``100 * intersection >= percent * union`` using integer arithmetic."""
    return (100 + percent) * intersection_size >= percent * size_sum


def _filter_matchable_nodes(sets: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the ``node`` and ``size`` of nodes with enough non-unique shingles to reach the similarity threshold.

    This prunes nodes that share only boilerplate with the others.
    """
    by_shingle = sets.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    shingle_counts = (
        sets.select("node", "size")
        .join(unique_shingles.groupBy("node").count(), "node", "left")
        .fillna(0)
    )
    shared_count = F.col("size") - F.col("count")
    return stored(
        shingle_counts.filter(
            100 * shared_count >= settings.percent * F.col("size")
        ).select("node", "size")
    )


def _weight() -> Column:
    return F.col("size") + NODE_WEIGHT


def _split_oversized_buckets(
    members: DataFrame, sets: DataFrame, settings: MinHashConfig, block_weight: int
) -> DataFrame:
    """Replace buckets exceeding ``block_weight`` with rare-shingle buckets that cover all their similar pairs."""
    oversized_buckets = stored(
        members.groupBy("bucket")
        .agg(F.sum(_weight()).alias("load"))
        .filter(F.col("load") > block_weight)
    )
    if oversized_buckets.isEmpty():
        return members
    nodes = (
        join_small_table(members, oversized_buckets, ["bucket"], "left_semi")
        .select("node", "root", "size")
        .distinct()
    )
    rebucketed_df = _filter_mixed_buckets(
        _bucket_by_rare_shingles(stored(nodes), sets, settings.percent), "root"
    )
    return stored(
        join_small_table(
            members, oversized_buckets, ["bucket"], "left_anti"
        ).unionByName(rebucketed_df)
    )


def _bucket_by_rare_shingles(
    nodes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Assign each node a ``bucket`` for every shingle that could be the rarest one it shares with a similar node.

    This is prefix filtering. With shingles sorted rarest first, two nodes can overlap only from that shingle onward,
    which gives an upper bound on the size of a match: the node's ``reach``.
    """
    node_shingles = join_small_table(sets, nodes, ["node"], "left_semi").select(
        "node", F.explode("shingles").alias("shingle")
    )
    shared_shingles = stored(
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ].alias("shared")
    ranked_df = (
        join_small_table(node_shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("node")
        .agg(rarest_first)
        .join(nodes, "node")
    )
    exploded_df = ranked_df.select(
        "node",
        "root",
        "size",
        F.size("shared").alias("sharing"),
        F.posexplode("shared"),
    )
    size = F.col("size")
    max_overlap = (F.col("sharing") - F.col("pos")).cast("long")
    max_match_size = (F.floor((100 + percent) * max_overlap / percent) - size).alias(
        "reach"
    )
    prefixes = exploded_df.filter(100 * max_overlap >= percent * size)
    prefixes = stored(
        prefixes.select(
            F.col("col").alias("bucket"), "node", "root", "size", max_match_size
        )
    )

    size_bounds = stored(
        prefixes.groupBy("bucket").agg(
            F.min("size").alias("smallest"), F.max("reach").alias("farthest")
        )
    )
    size_filtered_df = join_small_table(
        prefixes, size_bounds, ["bucket"], "inner"
    ).filter("smallest <= reach AND size <= farthest")
    return stored(size_filtered_df.select("bucket", "node", "root", "size"))


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each ``node`` a ``pool`` and ``block``. These affect only how often its shingle set is replicated.

    Overlapping buckets form an ``area``. Within an area, each component larger than a block gets its own pool, and the
    rest share one. Each pool is split into blocks in an order that co-locates the nodes of a large bucket.
    """
    areas = connected_components(members.select("node", "leader").distinct()).toDF(
        "node", "area"
    )
    members_with_counts = join_small_table(
        members, stored(members.groupBy("bucket").count()), ["bucket"], "inner"
    )
    largest_bucket = F.max_by("bucket", F.struct("count", "bucket")).alias("home")
    nodes = stored(
        join_small_table(
            members_with_counts.groupBy("node", "root", "size").agg(largest_bucket),
            areas,
            ["node"],
        )
    )
    nodes = add_group_aggregate(
        nodes, "root", "component_weight", F.sum(_weight()), fits_single_task(nodes)
    )
    pool = F.xxhash64(
        F.coalesce("area", "node"),
        F.when(F.col("component_weight") > block_weight, F.col("root")),
    )
    ordered_nodes = range_partition_rows(
        nodes.withColumn("pool", pool), ["pool"], ["home", "node"]
    )
    block = F.xxhash64(
        "pool", F.floor((F.col("filled") - _weight()) / block_weight)
    ).alias("block")
    return stored(
        ordered_nodes.with_running_total("filled", _weight()).rows.select(
            "node", "pool", block
        )
    )


def _route_to_host_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each ``node``, with its ``root`` and ``block``, once per ``host`` block it must be compared against.

    A host block contains a node from the same bucket but a different component. Hosts are resolved per pool first, to
    avoid enumerating all block pairs within one huge component.
    """
    assigned_df = stored(
        join_small_table(
            members.select("bucket", "node", "root"), blocks, ["node"], "inner"
        )
    )
    unique_root = F.when(F.min("root") == F.max("root"), F.min("root"))
    source_pools = assigned_df.groupBy("bucket", "pool").agg(
        unique_root.alias("guest_root")
    )
    host_blocks = assigned_df.groupBy("bucket", F.col("block").alias("host")).agg(
        unique_root.alias("host_root")
    )
    pool_routes = stored(
        source_pools.join(host_blocks, "bucket").filter(
            "(guest_root = host_root) IS NOT TRUE"
        )
    )
    node_routes = join_small_table(
        assigned_df, pool_routes, ["bucket", "pool"], "inner"
    ).filter("root IS DISTINCT FROM host_root")
    return node_routes.select("node", "root", "block", "host").distinct()


def _compare_blocks(
    visits: DataFrame, sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Compare the nodes routed between each pair of blocks and return edges (``a``, ``b``) between components."""
    source_block = F.col("block")
    host_block = F.col("host")
    tiles = visits.join(sets.hint("merge"), "node").select(
        F.least(source_block, host_block).alias("left"),
        F.greatest(source_block, host_block).alias("right"),
        (source_block <= host_block).alias("is_left"),
        (source_block >= host_block).alias("is_right"),
        "root",
        "size",
        "shingles",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = (tile.filter(pc.field(side)) for side in ("is_left", "is_right"))
        intersection_sizes = minhash.compute_intersection_sizes(
            left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
        )
        size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        is_similar = _meets_jaccard_threshold(
            intersection_sizes.astype(np.int64), size_sums, settings.percent
        )
        edges = minhash.find_spanning_edges(
            is_similar, left["root"].to_numpy(), right["root"].to_numpy()
        )
        return pa.table(list(edges), ["a", "b"])

    return (
        tiles.repartition("left", "right")
        .groupBy("left", "right")
        .applyInArrow(compare_tile, "a long, b long")
    )
