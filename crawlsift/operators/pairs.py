"""Pair the links and dates that a result page lists separately."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.operators.extract import explode_rows
from crawlsift.operators.skew import pick_per_key


def zip_lists(left: str, right: str) -> Column:
    """Zip two array columns into an array of pairs, truncated to the shorter array."""
    return F.slice(
        F.arrays_zip(left, right), 1, F.least(F.array_size(left), F.array_size(right))
    )


def zip_columns(pages: DataFrame, left: str, right: str) -> DataFrame:
    """Zip and explode two array columns into one row per ``pos``, truncated to the shorter array.

    A value missing from one array misaligns all later pairs. Use ``extract_rows`` to preserve alignment.
    """
    return explode_rows(
        pages.withColumn("_pairs", zip_lists(left, right)).drop(left, right), "_pairs"
    )


def last_per_key(df: DataFrame, key: str, within: Sequence[str]) -> DataFrame:
    """Deduplicate non-null keys within a page, keeping the highest ``pos`` and counting ``occurrences``."""
    return pick_per_key(
        df.filter(F.col(key).isNotNull()),
        [*within, key],
        ["pos"],
        F.count("*").alias("occurrences"),
    )
