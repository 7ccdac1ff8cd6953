"""Derive the current page for each URL from the fetch log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.functions.urls import url_key
from crawlsift.operators.skew import pick_per_key


def is_usable() -> Column:
    """Return whether a fetch succeeded and has a body. The result is never null."""
    return (
        F.col("http_status").isNotNull()
        & F.col("http_status").between(200, 299)
        & F.col("html").isNotNull()
    )


def with_url_key(df: DataFrame) -> DataFrame:
    """Add ``url_key``, derived from a non-null ``url`` column.

    The key is made non-nullable; otherwise every join on it would push down a null check that recomputes it.
    """
    return df.withColumn("url_key", F.coalesce(url_key("url"), F.lit("")))


def usable_fetches(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches that have a body, with ``url_key`` added."""
    return with_url_key(fetches.filter(is_usable()).drop("http_status", "redirect_to"))


def current_pages(readings: DataFrame) -> DataFrame:
    """Deduplicate usable fetches by URL key, keeping the latest (highest ``page_id``).

    Call this after extracting fields: ``html`` is dropped so that markup is never shuffled.
    """
    return pick_per_key(readings.drop("html"), ["url_key"], ["page_id"])


def page_versions(readings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the page versions current on any day in a date range, with ``valid_from`` and ``valid_to`` dates.

    Fetches are first deduplicated by key and day, so each window partition has at most one row per day in the range.
    """
    dated = readings.drop("html").withColumn(
        "valid_from", F.greatest(F.to_date("fetched_at"), F.lit(first_day))
    )
    daily = pick_per_key(
        dated.filter(F.col("valid_from") <= last_day),
        ["url_key", "valid_from"],
        ["page_id"],
    )
    window = Window.partitionBy("url_key").orderBy("valid_from")
    versions = (
        daily.withColumn("_newest", F.max("page_id").over(window))
        .filter("page_id = _newest")
        .drop("_newest")
    )
    return versions.withColumn(
        "valid_to", F.coalesce(F.lead("valid_from").over(window) - 1, F.lit(last_day))
    )
