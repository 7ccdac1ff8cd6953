"""Expand the first page of a search into requests for all its result pages."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.text import ColumnOrName, as_column
from crawlsift.functions.urls import format_url, url_key
from crawlsift.operators.skew import skew_join

NUMBERS_PER_BLOCK = 10_000


def numbered_url(
    url: ColumnOrName, page_number: ColumnOrName, parameter: str = "page"
) -> Column:
    """Build the URL of a search result page from its page number."""
    return format_url(f"{{}}&{parameter}={{}}", url, page_number)


def paginate_numbered(
    searches: DataFrame, last_page: ColumnOrName, parameter: str = "page"
) -> DataFrame:
    """Generate one row per ``page_no`` from 1 to the last page. The original ``url`` becomes ``parent_url``."""
    numbered = _explode_range(searches, as_column(last_page), "page_no").withColumn(
        "page_no", F.col("page_no") + 1
    )
    return numbered.withColumns(
        {"parent_url": F.col("url"), "url": numbered_url("url", "page_no", parameter)}
    )


def paginate_offset(
    searches: DataFrame,
    total: ColumnOrName,
    template: str,
    params: Mapping[str, Column],
    step: int = 100,
) -> DataFrame:
    """Generate one row per ``row_offset`` 0, ``step``, ... below the total. The input ``url`` becomes ``parent_url``.

    Offset 0 reuses the search URL. Other URLs are rendered from the template using ``{offset}`` and ``params``.
    """
    exploded = _explode_range(searches, F.ceil(as_column(total) / step), "row_offset")
    offsets = exploded.withColumn("row_offset", F.col("row_offset") * step)
    url = F.when(F.col("row_offset") == 0, F.col("url")).otherwise(
        format_url(template, offset="row_offset", **params)
    )
    return offsets.withColumns({"parent_url": F.col("url"), "url": url})


def offset_parameter(template: str) -> str | None:
    """Return the query parameter set to exactly the template's only ``{offset}``, if no other placeholder affects it."""
    match = re.fullmatch(
        r"(?:[^?#{]|\{host})*\?(?:[^#{]*&)?([\w.-]+)=\{offset}(?:[&#].*)?", template
    )
    return match[1] if match and template.count("{offset}") == 1 else None


def with_highest_stored(
    searches: DataFrame, pages: DataFrame, parameter: str, sample_url: Column
) -> DataFrame:
    """Add ``highest_stored``: the maximum value of a pagination parameter among each search's stored pages.

    Sites can report arbitrarily large page counts. Requests above this value match no stored page, so jobs that only
    need stored pages can safely skip them. The value is null if the search has no stored pages.
    """
    parameter_pattern = rf"([?&]{re.escape(parameter)}=)(\d+)"

    def build_search_key(url: ColumnOrName) -> Column:
        return url_key(F.regexp_replace(url, parameter_pattern, "$1"))

    numbers = F.regexp_extract_all("url_key", F.lit(parameter_pattern), 2).try_cast(
        "array<int>"
    )
    max_per_search = (
        pages.filter(F.col("url_key").rlike(parameter_pattern))
        .groupBy(build_search_key("url_key").alias("_series"))
        .agg(F.max(F.array_max(numbers)).cast("bigint").alias("highest_stored"))
    )
    keyed_searches = searches.withColumn("_series", sample_url).withColumn(
        "_series", build_search_key("_series")
    )
    return skew_join(keyed_searches, max_per_search, ["_series"]).drop("_series")


def _explode_range(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Explode each row into one row per number from 0 to ``count - 1``.

    The range is generated in blocks that are repartitioned across tasks, so a very large count causes neither an
    oversized array nor a straggler task.
    """
    bounded = df.withColumn("_last", count.cast("int") - 1)
    starts = F.when(
        F.col("_last") >= 0, F.sequence(F.lit(0), "_last", F.lit(NUMBERS_PER_BLOCK))
    )
    blocks = bounded.withColumn("_start", F.explode(starts))
    numbers = F.sequence(
        "_start", F.least("_last", F.col("_start") + (NUMBERS_PER_BLOCK - 1))
    )
    repartitioned = blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned.withColumn(name, F.explode(numbers)).drop("_start", "_last")
