"""Discover page templates by clustering pages with similar markup structure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.learning.features import extract_tag_features
from crawlsift.operators.graph import follow_chains
from crawlsift.operators.pages import current_pages, usable_fetches
from crawlsift.operators.skew import skew_join, pick_per_key
from crawlsift.scratch import materialize


def cluster_layouts(fetches: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Assign each current page to a template, identified by the ``template_page_id`` of a representative page.

    Pages are first grouped by ``shape``, a hash of their features. Each shape is compared with the most frequent shape
    for each of its features, and linked to the most similar one more frequent than itself that meets ``min_similarity``.
    The cost is therefore linear in the number of features, and the number of templates need not be known in advance.

    Similarity is the Jaccard index with features weighted by inverse document frequency, so shared menus and
    footers do not dominate. ``similarity`` in the result compares a page with its template.
    """
    page_features = usable_fetches(fetches).select(
        "url_key", "page_id", "site_id", extract_tag_features("html").alias("features")
    )
    pages = materialize(
        current_pages(page_features).withColumn(
            "shape", F.sha2(F.array_join("features", "\n"), 256)
        )
    )
    agg_exprs = (
        F.count("*").alias("pages"),
        F.min("page_id").alias("example"),
        F.first("features").alias("features"),
    )
    shapes = _add_feature_weights(
        materialize(pages.groupBy("shape").agg(*agg_exprs)), pages.count()
    )

    def select_shapes_as(join_key: str) -> DataFrame:
        return shapes.select(
            F.col("shape").alias(join_key), F.col("weights").alias("theirs"), "example"
        )

    candidates = shapes.select(
        "shape", "weights", F.explode("leaders").alias("leader")
    ).filter("leader != shape")
    pairs = skew_join(candidates, select_shapes_as("leader"), ["leader"])
    scored = pairs.select("shape", "leader", _weighted_jaccard().alias("similarity"))
    best_matches = pick_per_key(
        scored.filter(F.col("similarity") >= min_similarity),
        ["shape"],
        ["similarity", "leader"],
    )
    roots = follow_chains(
        best_matches.select(F.col("shape").alias("node"), F.col("leader").alias("next"))
    )

    with_roots = shapes.join(roots.withColumnRenamed("node", "shape"), "shape", "left")
    members = with_roots.select(
        "shape", "pages", "weights", F.coalesce("end", "shape").alias("root")
    )
    templates = select_shapes_as("root").join(
        members.groupBy("root").agg(F.sum("pages").alias("template_pages")), "root"
    )
    assignments = skew_join(members, templates, ["root"]).select(
        "shape",
        F.col("example").alias("template_page_id"),
        "template_pages",
        _weighted_jaccard().alias("similarity"),
    )
    return skew_join(
        pages.select("page_id", "site_id", "shape"), assignments, ["shape"]
    ).drop("shape")


def _add_feature_weights(shapes: DataFrame, page_count: int) -> DataFrame:
    """Add each shape's IDF feature ``weights`` and its ``leaders``, the most frequent shape for each feature."""
    shape_features = shapes.select(
        "shape", "pages", "example", F.explode_outer("features").alias("feature")
    )
    feature_stats = shape_features.groupBy("feature").agg(
        F.log((page_count + 1) / F.sum("pages")).alias("weight"),
        F.max_by("shape", F.struct("pages", "shape")).alias("leader"),
    )
    weights = F.collect_list(
        F.when(F.col("feature").isNotNull(), F.struct("feature", "weight"))
    )
    by_shape = skew_join(shape_features, feature_stats, ["feature"]).groupBy(
        "shape", "pages", "example"
    )
    return materialize(
        by_shape.agg(
            F.sort_array(weights).alias("weights"),
            F.collect_set("leader").alias("leaders"),
        )
    )


def _weighted_jaccard() -> Column:
    def sum_weights(features: Column) -> Column:
        return F.aggregate(
            features, F.lit(0.0), lambda acc, feature: acc + feature.weight
        )

    intersection = sum_weights(F.array_intersect("weights", "theirs"))
    union = sum_weights(F.array_union("weights", "theirs"))
    return F.coalesce(F.try_divide(intersection, union), F.lit(1.0))
