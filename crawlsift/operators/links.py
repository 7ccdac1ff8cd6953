"""Generate requests and match them to stored pages. Following a link is an equi-join on the URL key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.urls import encode_keyword, format_url, url_key
from crawlsift.operators.pages import is_usable, with_url_key
from crawlsift.operators.skew import explode_choices, skew_join, pick_per_key

KEYWORD_PLACEHOLDER = "{}"


def keyword_urls(
    templates: DataFrame, keywords: DataFrame, space: str | Column = "+"
) -> DataFrame:
    """Add a ``url`` for each ``keyword`` by substituting it into ``url_template``.

    A template without a placeholder is used as is, with a null keyword.
    """
    has_placeholder = F.col("url_template").contains(KEYWORD_PLACEHOLDER)
    rendered_url = F.replace(
        "url_template", F.lit(KEYWORD_PLACEHOLDER), encode_keyword("keyword", space)
    )
    searches = explode_choices(templates, keywords, "keyword", only_if=has_placeholder)
    return searches.withColumn("url", F.coalesce(rendered_url, "url_template")).drop(
        "url_template"
    )


def seed_urls(
    templates: DataFrame, keywords: DataFrame, space: str | Column = "+"
) -> DataFrame:
    """Return each site's distinct seed URLs, with the smallest keyword that produces each URL."""
    return (
        keyword_urls(templates, keywords, space)
        .groupBy("site_id", "url")
        .agg(F.min("keyword").alias("keyword"))
    )


def expand_searches(
    places: DataFrame, column: str, keywords: DataFrame, template: str
) -> DataFrame:
    """Build one search ``url`` per place and ``keyword`` from a template containing ``{place}`` and ``{keyword}``."""
    url = format_url(template, place=column, keyword=encode_keyword("keyword"))
    # Repartition explicitly: AQE sizes tasks by the small input, not by the much larger exploded output.
    repartitioned = places.distinct().repartition(
        places.sparkSession.sparkContext.defaultParallelism
    )
    return explode_choices(repartitioned, keywords, "keyword").withColumn("url", url)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by site, URL key and stage, adding the count of logged ``requests`` per key.

    The row with the smallest ``url``, then the smallest ``parent_url``, is kept, so the result is deterministic.
    """
    keyed = with_url_key(
        requests.select(
            "request_id", "site_id", "stage", "url", "parent_url"
        ).distinct()
    )
    keys = ["site_id", "url_key", "stage"]
    count = F.count("*").alias("requests")
    return pick_per_key(
        keyed.drop("request_id"), keys, ["url", "parent_url"], count, last=False
    )


def merge_requests(
    *requests: DataFrame, keys: Sequence[str] = ("site_id", "url_key")
) -> DataFrame:
    """Union requests and aggregate to one row per key, collecting the distinct ``branch`` labels in ``branches``."""
    unioned = reduce(
        DataFrame.unionByName, (df.select(*keys, "branch") for df in requests)
    )
    return unioned.groupBy(*keys).agg(
        F.sort_array(F.collect_set("branch")).alias("branches")
    )


def follow_links(
    requests: DataFrame, pages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join requests to pages on the key of their ``url``. ``pages`` must have one row per ``url_key``.

    With ``how="left"``, requests without a matching stored page are kept.
    """
    return skew_join(
        requests.withColumn("url_key", url_key("url")), pages, ["url_key"], how
    )


def with_stored_flag(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a ``stored`` flag indicating whether each request matches one of the given current pages."""
    joined = follow_links(
        requests, pages.select("url_key", F.lit(True).alias("stored")), "left"
    )
    return joined.fillna({"stored": False}).drop("url_key")


def request_outcomes(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` and the fetch it is based on.

    ``found``: the current page. ``unusable``: the latest fetch, if none succeeded. ``missing``: never fetched.
    """
    attempts = with_url_key(fetches).select(
        "url_key",
        "page_id",
        "http_status",
        F.length("html").alias("html_chars"),
        is_usable().alias("usable"),
    )
    joined = follow_links(
        requests, pick_per_key(attempts, ["url_key"], ["usable", "page_id"]), "left"
    )
    outcome = (
        F.when(F.col("usable"), "found")
        .when(~F.col("usable"), "unusable")
        .otherwise("missing")
    )
    return joined.withColumn("outcome", outcome).drop("usable")
