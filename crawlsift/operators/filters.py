"""Row filters and routing labels. None of these operators triggers a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.dates import DateStyle, month_day
from crawlsift.functions.text import ColumnOrName, as_column, first_of
from crawlsift.operators.sites import ListSource, is_blocked, with_allowed, with_list

Styles = DateStyle | Mapping[str, DateStyle]


def filter_domains(requests: DataFrame, domains: ListSource) -> DataFrame:
    """Filter requests by a per-site or global domain allowlist, and add ``host``.

    Start requests, which have a null ``parent_url``, are always kept.
    """
    is_start = (
        F.col("parent_url").isNull()
        if "parent_url" in requests.columns
        else F.lit(False)
    )
    return (
        with_allowed(requests, domains)
        .filter(is_start | F.col("allowed"))
        .drop("allowed")
    )


def falls_on(
    column: str, style: Styles, target: Column, compare: str = "date"
) -> Column:
    """Return whether a row's date string matches the target date.

    ``style`` is the date format, either for all rows or per ``layout``. ``compare`` is ``date``,
    ``month_day`` (ignores the year) or ``text`` (exact match on the zero-padded string).
    """
    if isinstance(style, DateStyle):
        return style.falls_on(column, target, compare)
    return by_layout(
        {
            layout: date_style.falls_on(column, target, compare)
            for layout, date_style in style.items()
        }
    )


def filter_on_date(
    df: DataFrame, column: str, style: Styles, target: Column, compare: str = "date"
) -> DataFrame:
    """Keep the rows that satisfy :func:`falls_on`. Rows with null or unparseable dates are dropped."""
    return df.filter(falls_on(column, style, target, compare))


def by_layout(expressions: Mapping[str, Column]) -> Column:
    """Select the expression for the row's ``layout``, or null if the layout is not in the mapping."""
    case = F
    for layout, value in expressions.items():
        case = case.when(F.col("layout") == layout, value)
    return case


def exclude_values(df: DataFrame, column: str, blocklist: ListSource) -> DataFrame:
    """Drop rows whose value, such as a press email address, is on a per-site or global blocklist."""
    return (
        with_list(df, blocklist, "blocked_values")
        .filter(~is_blocked(column))
        .drop("blocked_values")
    )


def candidate_hits(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the hits eligible for a ledger: those whose ``email`` is not null, empty or blocked."""
    return exclude_values(hits.filter(F.col("email") != ""), "email", sites)


def require_match(pages: DataFrame, *columns: str) -> DataFrame:
    """Drop pages where all the given array columns are null or empty."""
    return pages.filter(
        sum(F.greatest(F.size(column), F.lit(0)) for column in columns) > 0
    )


def first_match(pages: DataFrame, *columns: str) -> DataFrame:
    """Replace each array column with its first element, dropping pages where all are empty."""
    return require_match(pages, *columns).withColumns(
        {column: first_of(column) for column in columns}
    )


def limit_rows(df: DataFrame, limit: int | Column) -> DataFrame:
    """Keep the first ``limit`` rows of each page by ``pos``. The limit may vary per page; null keeps no rows."""
    return df.filter(F.col("pos") <= limit)


def route_by_count(
    pages: DataFrame, total: ColumnOrName, page_size: int = 100
) -> DataFrame:
    """Add a search page's ``route``: ``inline`` if its results fit one page, else ``paged``; ``empty`` if unknown."""
    total = as_column(total)
    route = (
        F.when(total <= page_size, "inline")
        .when(total > page_size, "paged")
        .otherwise("empty")
    )
    return pages.withColumn("route", route)


def route_by_date(df: DataFrame, day: Column, target: Column) -> DataFrame:
    """Add a row's ``route``: ``match`` on the target's month and day, ``other_day``, or ``unparsed`` if null."""
    is_match = month_day(day) == month_day(target)
    return df.withColumn(
        "route",
        F.when(day.isNull(), "unparsed").when(is_match, "match").otherwise("other_day"),
    )
