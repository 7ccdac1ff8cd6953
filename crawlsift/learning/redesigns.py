"""Learn replacement XPaths for a redesigned site from values present both before and after the redesign.

A URL *breaks* for a field if the field's path matched on an earlier fetch but matches nothing on the latest one.
Earlier values that still appear anywhere in the latest fetch are its *true values*: ground truth that needs no
manual labelling. Unlike :mod:`crawlsift.learning.selectors`, which relies on value patterns, this distinguishes a
posting's date from a similar date next to it, and the results from a sidebar with the same markup. The trade-off is
that it needs URLs fetched both before and after the redesign.

A learned path has the form ``anchor//tail``. The *tail* matches a value's nearest one or two ancestors, each by tag
alone, by position or by an attribute. The optional *anchor* matches an attribute of any higher ancestor. Banners,
wrappers and groups between the two are ignored. Once a listing's cell paths are known, :mod:`crawlsift.learning.rows`
finds its entry boundaries.

A page's nodes and their paths are about a hundred times its size. Pages are therefore bucketed once, and all derived
data stays in its page's bucket: only per-path aggregates are shuffled.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.text import trim_and_drop_blanks, first_of, trim_space
from crawlsift.learning.rows import induce_rows, plainest_first
from crawlsift.learning.selectors import WATCHED_PATHS, read_watched_paths
from crawlsift.learning.trees import surroundings, with_nodes
from crawlsift.operators.fields import Rows
from crawlsift.operators.filters import by_layout
from crawlsift.operators.pages import usable_fetches
from crawlsift.operators.sites import of_layout
from crawlsift.operators.skew import join_small_table, narrow_to, pick_per_key
from crawlsift.plans.site_paths import ONE_PER_ROW, ROWS
from crawlsift.scratch import materialize, materialize_in_buckets, materialize_parsed
from crawlsift.session import defaults
from crawlsift.sources.buckets import MAX_BUCKETS

# True values can be matched in any attribute, so also monitor the reply form, which holds a posting's contact.
REDESIGN_PATHS = WATCHED_PATHS | {
    layouts.CLASSIFIEDS: WATCHED_PATHS[layouts.CLASSIFIEDS]
    | {"form_values": layouts.FORM_VALUES}
}
# Listing rows by layout, including the key cell that identifies an entry across fetches: its link, or else its text.
ENTRY_ROWS = layouts.LISTING_ROWS | {layouts.INLINE_BOARD: layouts.INLINE_BLOCKS}

SITE_FIELD_KEY = ["site_id", "field"]
# Weight of recall relative to precision. New postings are not true values, so even the correct path loses precision.
RECALL_WEIGHT = 4
# Total weight of a value, split among the nodes that contain it on a page. Divisible by every integer from 1 to 16.
VALUE_WEIGHT = 720_720
# Target markup size per bucket, small enough for a task to sort all of its node paths in memory.
BUCKET_BYTES = 1024 * 1024
# Let joins on page_id plus additional keys reuse the bucketing and avoid a shuffle.
BUCKETED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def relearn_redesigns(
    fetches: DataFrame,
    sites: DataFrame,
    paths: Mapping[str, Mapping[str, str]] = REDESIGN_PATHS,
    min_recall: float = 0.5,
) -> DataFrame:
    """Learn a ``new_path`` for each site and ``field`` whose ``old_path`` broke. ``broken_pages`` counts those URLs.

    ``recall`` is the fraction of their ``true_values`` that the new path selects, across ``repaired_pages`` pages.
    ``precision`` is the fraction of selected values that are true, on pages with any true values. Paths that reach
    ``min_recall`` are ranked by both metrics, then by fewest positional predicates, then by shortest length. If none
    qualifies, or no values remain (e.g. on a maintenance page), ``new_path`` is null. Duplicate fetches count once.

    Listings also get the field ``rows``, whose values are whole entries, and may name a cell as ``one_per_row``.
    """
    return learn_paths(
        find_breaks(read_old_paths(fetches, sites, paths)), fetches, min_recall
    )


def read_old_paths(
    fetches: DataFrame,
    sites: DataFrame,
    paths: Mapping[str, Mapping[str, str]] = REDESIGN_PATHS,
) -> DataFrame:
    """Extract the distinct, trimmed, non-blank ``old_values`` for each usable fetch and ``field`` of its layout.

    For the ``rows`` field these are the entry keys. Only it has ``old_rows``: structs of ``key`` and ``date_text``.
    """
    row_specs = {f"{layout}_rows": rows for layout, rows in ENTRY_ROWS.items()}
    extracted = read_watched_paths(
        of_layout(usable_fetches(fetches), sites, *paths), paths, **row_specs
    )
    row_reading = by_layout(
        {
            layout: _build_row_reading(f"{layout}_rows", rows)
            for layout, rows in ENTRY_ROWS.items()
        }
    )
    value_readings = F.transform(
        "readings", lambda reading: reading.withField("old_rows", F.lit(None))
    )
    readings = F.inline_outer(
        F.array_compact(F.concat(value_readings, F.array(row_reading)))
    )
    fields = extracted.select("site_id", "url_key", "url", "page_id", readings)
    return fields.withColumn(
        "old_values", F.array_distinct(trim_and_drop_blanks("old_values"))
    )


def find_breaks(readings: DataFrame) -> DataFrame:
    """Return the latest ``page_id`` and the last non-empty reading for each site, field and URL that broke."""
    working_page_id = F.when(F.size("old_values") > 0, F.col("page_id"))
    histories = readings.groupBy(*SITE_FIELD_KEY, "old_path", "url_key").agg(
        F.max("page_id").alias("page_id"),
        F.max(working_page_id).alias("last_working"),
        *(
            F.max_by(name, working_page_id).alias(name)
            for name in ("old_values", "old_rows")
        ),
    )
    return histories.filter("last_working < page_id").drop("last_working")


def learn_paths(
    breaks: DataFrame, fetches: DataFrame, min_recall: float = 0.5
) -> DataFrame:
    """Learn paths for the given breaks, as in :func:`relearn_redesigns`. Only their latest fetches are parsed."""
    spark = fetches.sparkSession
    breaks = materialize_parsed(breaks)
    pages = narrow_to(fetches.select("site_id", "page_id", "html"), breaks, ["page_id"])
    sizes = pages.select("page_id", F.octet_length("html").alias("size")).join(
        breaks, "page_id", "left_semi"
    )
    required_buckets = (sizes.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES + 1
    num_buckets = min(
        max(required_buckets, spark.sparkContext.defaultParallelism), MAX_BUCKETS
    )
    with defaults(spark, BUCKETED_JOIN_CONF):
        return materialize(
            _learn_paths_bucketed(breaks, pages, num_buckets, min_recall)
        )


def _learn_paths_bucketed(
    breaks: DataFrame, pages: DataFrame, num_buckets: int, min_recall: float
) -> DataFrame:
    bucket_by_page = partial(materialize_in_buckets, key="page_id", count=num_buckets)
    breaks = bucket_by_page(breaks.repartition(num_buckets, "page_id"))
    nodes = bucket_by_page(
        _extract_nodes(breaks, pages.repartition(num_buckets, "page_id"))
    )
    values = nodes.select("site_id", "page_id", "node", "ways", F.inline("leaves"))
    values = values.withColumn("value", trim_space("value")).filter("value != ''")
    old_values = breaks.select(
        *SITE_FIELD_KEY, "page_id", F.explode("old_values").alias("value")
    )
    matched_values = bucket_by_page(
        old_values.join(values, ["site_id", "page_id", "value"])
    )

    examples = matched_values.filter(F.col("field") != ROWS)
    old_rows = breaks.select(
        *SITE_FIELD_KEY, "page_id", F.inline("old_rows")
    ).distinct()
    matched_keys = matched_values.withColumnRenamed("value", "key")
    known_rows = bucket_by_page(
        old_rows.join(matched_keys, ["page_id", "key"], "left_semi")
    )
    ground_truth = examples.select(*SITE_FIELD_KEY, "page_id", "value").distinct()
    all_ground_truth = ground_truth.select(*SITE_FIELD_KEY).union(
        known_rows.select(*SITE_FIELD_KEY)
    )
    true_value_counts = all_ground_truth.groupBy(*SITE_FIELD_KEY).agg(
        F.count("*").alias("true_values")
    )
    field_stats = breaks.groupBy(*SITE_FIELD_KEY, "old_path").agg(
        F.count("*").alias("broken_pages")
    )
    field_stats = materialize(
        field_stats.join(true_value_counts, SITE_FIELD_KEY, "left").fillna(
            0, ["true_values"]
        )
    )

    def filter_by_recall(counts: DataFrame) -> DataFrame:
        with_total = join_small_table(
            counts,
            field_stats.select(*SITE_FIELD_KEY, "true_values"),
            SITE_FIELD_KEY,
            "inner",
        )
        return with_total.filter(
            f"found >= greatest({min_recall} * true_values, 1)"
        ).drop("true_values")

    # An anchor can only narrow a tail's matches, so prune low-recall tails before trying any anchors.
    tail_counts = (
        _add_path_suffixes(examples)
        .groupBy(*SITE_FIELD_KEY, "tail")
        .agg(F.count_distinct("page_id", "value").alias("found"))
    )
    tails = materialize(filter_by_recall(tail_counts).select(*SITE_FIELD_KEY, "tail"))
    candidates = bucket_by_page(_build_candidates(values, tails, ground_truth))
    anchors = bucket_by_page(_build_anchor_ranges(nodes))
    # An anchor's recall is bounded by the pages it appears on, which prunes anchors specific to one posting.
    common_anchors = materialize(
        filter_by_recall(_compute_anchor_upper_bounds(anchors, examples))
        .select("site_id", "anchor")
        .distinct()
    )
    anchors = join_small_table(
        anchors, common_anchors, ["site_id", "anchor"], "left_semi"
    ).drop("site_id")
    scored_paths = join_small_table(
        filter_by_recall(_score_anchors(candidates, anchors)),
        field_stats,
        SITE_FIELD_KEY,
        "inner",
    )
    score = F.col("found") / (RECALL_WEIGHT * F.col("true_values") + F.col("selected"))
    best_paths = pick_per_key(
        scored_paths, SITE_FIELD_KEY, [score, *plainest_first()]
    ).select(*SITE_FIELD_KEY, "anchor", "tail", "new_path")

    cells = bucket_by_page(
        _filter_candidates_by_paths(materialize(best_paths), candidates, anchors)
    )
    row_paths = filter_by_recall(
        induce_rows(known_rows, cells, nodes, anchors).withColumn("field", F.lit(ROWS))
    )
    return field_stats.join(
        _count_values(cells).unionByName(row_paths, allowMissingColumns=True),
        SITE_FIELD_KEY,
        "left",
    ).select(
        *SITE_FIELD_KEY,
        "old_path",
        "new_path",
        ONE_PER_ROW,
        "broken_pages",
        F.zeroifnull("repaired_pages").alias("repaired_pages"),
        "true_values",
        F.try_divide("found", "true_values").alias("recall"),
        F.try_divide("found", "selected").alias("precision"),
    )


def _build_row_reading(column: str, rows: Rows) -> Column:
    key_cell = "href" if "href" in rows.cells else "texts"

    def extract_key_and_date(row: Column) -> Column:
        date_text = (
            trim_space(first_of(row.date_text))
            if "date_text" in rows.cells
            else F.lit(None)
        )
        return F.struct(
            first_of(trim_and_drop_blanks(row[key_cell])).alias("key"),
            F.coalesce(date_text, F.lit("")).alias("date_text"),
        )

    return F.struct(
        F.lit(ROWS).alias("field"),
        F.lit(rows.path).alias("old_path"),
        F.flatten(f"{column}.{key_cell}").alias("old_values"),
        F.transform(column, extract_key_and_date).alias("old_rows"),
    )


def _extract_nodes(breaks: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per node of each broken page."""
    parsed_pages = with_nodes(
        pages.join(breaks, "page_id", "left_semi").dropDuplicates(["page_id"])
    )
    return parsed_pages.select("site_id", "page_id", F.inline_outer(surroundings()))


def _add_path_suffixes(values: DataFrame) -> DataFrame:
    """Explode each value into one row per matching ``tail``, with its ``owner`` node and the tail's ``top`` node."""
    passthrough_cols = [name for name in values.columns if name != "ways"]
    exploded = values.select(
        *passthrough_cols, F.col("ways")[0].top.alias("owner"), F.inline("ways")
    )
    return exploded.withColumn("tail", F.concat_ws("/", "tail", "leaf")).drop("leaf")


def _build_candidates(
    values: DataFrame, tails: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Return the values that each field's tails select on pages with true values, flagged with ``is_true``."""
    return (
        join_small_table(
            _add_path_suffixes(values), tails, ["site_id", "tail"], "inner"
        )
        .join(ground_truth, ["page_id", "field"], "left_semi")
        .join(
            ground_truth.withColumn("is_true", F.lit(True)),
            [*SITE_FIELD_KEY, "page_id", "value"],
            "left",
        )
    )


def _build_anchor_ranges(nodes: DataFrame) -> DataFrame:
    """Return the node ranges under each ``anchor``, from ``opens`` (exclusive) to ``closes`` (inclusive)."""
    page_keys = ["site_id", "page_id"]
    predicates = nodes.filter("last > node").select(
        *page_keys, "node", "last", F.explode("tests").alias("test")
    )
    preceding_window = (
        Window.partitionBy("page_id", "test")
        .orderBy("node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = predicates.withColumn(
        "covered", F.max("last").over(preceding_window)
    ).filter("coalesce(covered < node, true)")
    ranges = outermost.selectExpr(
        *page_keys, "concat('//*', test) AS anchor", "node AS opens", "last AS closes"
    )
    return ranges.union(
        nodes.filter("node = 0").selectExpr(*page_keys, "''", "-1", "last")
    )


def _compute_anchor_upper_bounds(anchors: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute an upper bound on the true values ``found`` under each anchor, regardless of the tail."""
    counts_per_page = examples.groupBy(*SITE_FIELD_KEY, "page_id").count()
    anchor_pages = (
        anchors.select("page_id", "anchor").distinct().join(counts_per_page, "page_id")
    )
    return anchor_pages.groupBy(*SITE_FIELD_KEY, "anchor").agg(
        F.sum("count").alias("found")
    )


def _score_anchors(candidates: DataFrame, anchors: DataFrame) -> DataFrame:
    """Count the values ``selected`` and the true values ``found`` by each tail under each anchor.

    A range's count is the difference between the running totals at its endpoints. This avoids joining each value to
    its ancestor anchors, of which a deeply nested page has thousands.
    """
    group_keys = [*SITE_FIELD_KEY, "page_id", "tail"]
    weight = F.ceil(
        VALUE_WEIGHT / F.count("*").over(Window.partitionBy(*group_keys, "value"))
    )
    point = F.expr(
        "struct(top AS at, '' AS anchor, 0 AS sign, selected, if(is_true, selected, 0) AS found)"
    )
    points = (
        candidates.withColumn("selected", weight)
        .groupBy(*group_keys)
        .agg(F.collect_list(point).alias("points"))
    )
    endpoints = anchors.selectExpr(
        "page_id", "anchor", "stack(2, opens, -1, closes, 1) AS (at, sign)"
    ).groupBy("page_id")
    endpoints = endpoints.agg(
        F.expr(
            "collect_list(struct(at, anchor, sign, 0L AS selected, 0L AS found)) AS ends"
        )
    )
    # Avoid a union here: the planner would lose track of the partitioning by page.
    events = points.join(endpoints, "page_id").select(
        *group_keys, F.inline(F.concat("points", "ends"))
    )

    running_window = Window.partitionBy(*group_keys).orderBy("at")
    count_cols = ("selected", "found")
    signed_totals = {
        name: F.col("sign") * F.sum(name).over(running_window) for name in count_cols
    }
    totals = events.withColumns(signed_totals).filter("sign != 0")
    scored_paths = totals.groupBy(*SITE_FIELD_KEY, "anchor", "tail").agg(
        *((F.sum(name) / VALUE_WEIGHT).alias(name) for name in count_cols)
    )
    return scored_paths.withColumn("new_path", F.concat_ws("//", "anchor", "tail"))


def _filter_candidates_by_paths(
    paths: DataFrame, candidates: DataFrame, anchors: DataFrame
) -> DataFrame:
    ranges = anchors.withColumnsRenamed(
        {"page_id": "anchor_page", "anchor": "its_anchor"}
    )
    is_under_anchor = F.expr(
        "page_id = anchor_page AND anchor = its_anchor AND opens < top AND top <= closes"
    )
    return join_small_table(candidates, paths, [*SITE_FIELD_KEY, "tail"], "inner").join(
        ranges, is_under_anchor, "left_semi"
    )


def _count_values(cells: DataFrame) -> DataFrame:
    distinct_values = cells.select(
        *SITE_FIELD_KEY, "new_path", "page_id", "value", "is_true"
    ).distinct()
    return distinct_values.groupBy(*SITE_FIELD_KEY, "new_path").agg(
        F.count_distinct(F.when(F.col("is_true"), F.col("page_id"))).alias(
            "repaired_pages"
        ),
        F.count("*").alias("selected"),
        F.count("is_true").alias("found"),
    )
