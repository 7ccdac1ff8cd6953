"""Connected components by alternating large-star and small-star.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and
together they reduce every component to a star around its smallest node in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.columns import make_struct
from crawlsift.llm.frames import fits_single_task, stored, add_group_aggregate

# Iterations between convergence checks when the edges fit in a single task and need no shuffle.
SINGLE_TASK_ITERATIONS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest node (``root``), given two columns of undirected edges."""
    endpoints = edges.toDF("a", "b").filter("a != b")
    edges = stored(
        endpoints.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
    )
    while True:
        single_task = fits_single_task(edges)
        for _ in range(SINGLE_TASK_ITERATIONS if single_task else 1):
            edges = _small_star(_large_star(edges, single_task), single_task)
        edges = stored(edges)
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame, single_task: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    high, low = F.col("high"), F.col("low")
    adjacency = edges.select(
        F.inline(
            F.array(
                make_struct(node=high, neighbour=low),
                make_struct(node=low, neighbour=high),
            )
        )
    )
    adjacency = add_group_aggregate(
        adjacency, "node", "lowest", F.min(F.least("node", "neighbour")), single_task
    )
    return adjacency.filter("neighbour > node").selectExpr(
        "neighbour AS high", "lowest AS low", "lowest < node AS moved"
    )


def _small_star(edges: DataFrame, single_task: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        add_group_aggregate(edges, "high", "lowest", F.min("low"), single_task)
        .selectExpr(
            "if(low > lowest, low, high) AS high",
            "lowest AS low",
            "moved OR low > lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
