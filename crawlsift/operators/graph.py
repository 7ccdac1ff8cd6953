"""Iterative graph algorithms built from joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates the lineage and limits recomputation after an
executor failure to one iteration. Loops run to completion, with no iteration cap.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crawlsift.operators.skew import broadcast_if_few, skew_join
from crawlsift.scratch import checkpoint, materialize, replace_materialized

# Merge BFS levels at this interval to keep the plan for the union of visited nodes small.
LEVELS_PER_MERGE = 8


def breadth_first(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``depth`` of every reachable ``node`` and its smallest ``parent`` on a shortest path.

    Multiple searches run at once, keyed by ``search``. ``seeds`` has ``search`` and ``node``; ``edges`` has
    ``search``, ``parent`` and ``node``. All columns are integers.
    """
    edges = _cache_partitioned_by(edges, "search", "parent")
    try:
        seed_columns = {
            "depth": F.lit(0),
            "parent": F.lit(None).cast(edges.schema["parent"].dataType),
        }
        frontier, size = _checkpoint_and_aggregate(
            seeds.select("search", "node").distinct().withColumns(seed_columns),
            F.count("*"),
        )
        levels, visited_count = [frontier], size
        for depth in count(1):
            visited = reduce(DataFrame.unionByName, levels)
            if not size:
                return visited
            if depth % LEVELS_PER_MERGE == 0:
                visited = materialize(visited)
                levels = [visited]
            parents = frontier.select("search", F.col("node").alias("parent"), "depth")
            neighbours = (
                edges.join(broadcast_if_few(parents, size), ["search", "parent"])
                .groupBy("search", "node")
                .agg(
                    (F.min("depth") + 1).alias("depth"), F.min("parent").alias("parent")
                )
            )
            unvisited = neighbours.join(
                broadcast_if_few(visited, visited_count),
                ["search", "node"],
                "left_anti",
            )
            frontier, size = _checkpoint_and_aggregate(unvisited, F.count("*"))
            levels.append(frontier)
            visited_count += size
    finally:
        edges.unpersist()


def follow_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the ``end`` of its chain and the number of ``hops`` to reach it.

    ``links`` has one row per ``node`` with its ``next``. A chain ends at the first value, including null, that is
    not a ``node``. If a chain enters a cycle, ``loops`` is true and ``end`` and ``hops`` are undefined. Pointer
    jumping doubles the distance covered per iteration, so a chain of n links takes about log2(n) iterations.
    """
    links = materialize(links.select("node", "next"))
    has_next = links.select(F.col("node").alias("next"), F.lit(True).alias("open"))
    chains = (
        skew_join(links, has_next, ["next"])
        .fillna({"open": False})
        .withColumn("hops", F.lit(1).cast("bigint"))
    )
    chains = materialize(chains)
    prev_open_count = None
    while True:
        open_count = chains.filter("open").count()
        # Each iteration resolves at least the shortest open acyclic chain, so no progress means only cycles remain.
        if open_count in (0, prev_open_count):
            return chains.select(
                "node", F.col("next").alias("end"), "hops", F.col("open").alias("loops")
            )
        successors = chains.select(
            F.col("node").alias("next"),
            F.struct("next", "hops", "open").alias("onward"),
        )
        jumped = skew_join(chains.filter("open"), successors, ["next"], "inner").select(
            "node",
            "onward.next",
            "onward.open",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
        )
        chains = replace_materialized(
            chains, chains.filter("NOT open").unionByName(jumped)
        )
        prev_open_count = open_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest member (``root``), given undirected edges between ``a`` and ``b``.

    Root nodes are omitted. This is the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and high-degree nodes only go
    through a ``min`` aggregation and a skew join.
    """
    pairs = edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    pairs = materialize(pairs.distinct())
    while True:
        pairs = replace_materialized(
            pairs, _small_star(_large_star(pairs.select("high", "low")))
        )
        if pairs.filter("moved").isEmpty():
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = pairs.groupBy(F.col("high").alias("_low")).agg(
        F.min("low").alias("lowest")
    )
    joined = skew_join(pairs, min_neighbours.withColumnRenamed("_low", "low"), ["low"])
    edges = joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )
    return _deduplicate_pairs(edges)


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        pairs,
        pairs.groupBy("high").agg(F.min("low").alias("lowest")),
        ["high"],
        "inner",
    )
    changed = F.col("low") != F.col("lowest")
    high = F.when(changed, F.col("low")).otherwise(F.col("high"))
    edges = joined.select(
        high.alias("high"),
        F.col("lowest").alias("low"),
        (changed | F.col("moved")).alias("moved"),
    )
    return _deduplicate_pairs(edges)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score``, ``in_links`` and ``out_links`` of every ``node``. Scores average 1.

    ``edges`` holds distinct pairs of integer ``source`` and ``target`` nodes. A dangling node distributes its score
    across all nodes. That contribution and the teleport term are uniform, so they are tracked as one scalar,
    ``base``, and each iteration only propagates contributions along edges.
    """
    edges = materialize(edges)
    out_links = edges.groupBy("source").agg(F.count("*").alias("out_links"))
    in_links = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("in_links")
    )
    weighted_edges = _cache_partitioned_by(edges.join(out_links, "source"), "source")
    node_count = nodes.count()

    base = 1.0
    link_scores = nodes.select(
        F.col("node").alias("source"), F.lit(0.0).alias("gain")
    ).limit(0)
    try:
        for _ in range(iterations):
            contribution = (F.coalesce("gain", F.lit(0.0)) + base) / F.col("out_links")
            scored_edges = weighted_edges.join(
                broadcast_if_few(link_scores, node_count), "source", "left"
            )
            incoming = scored_edges.groupBy("target").agg(
                (F.sum(contribution) * damping).alias("gain")
            )
            link_scores, total = _checkpoint_and_aggregate(
                incoming.withColumnRenamed("target", "source"), F.sum("gain")
            )
            base = 1.0 - (total or 0.0) / max(node_count, 1)
    finally:
        weighted_edges.unpersist()

    ranked = nodes.join(in_links, "node", "left")
    for metric_df in (out_links, link_scores):
        ranked = ranked.join(
            metric_df.withColumnRenamed("source", "node"), "node", "left"
        )
    return ranked.fillna(0).select(
        "node", (F.col("gain") + base).alias("score"), "in_links", "out_links"
    )


def _cache_partitioned_by(edges: DataFrame, *keys: str) -> DataFrame:
    """Cache edges partitioned and sorted by the join keys, so they are shuffled once rather than in every iteration."""
    return edges.repartition(*keys).sortWithinPartitions(*keys).persist()


def _checkpoint_and_aggregate(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, float | None]:
    """Checkpoint an iteration's result and compute one aggregate over it in the same pass."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, metric.alias("measure"))),
        observation.get["measure"],
    )
