"""Deduplicate values within a run and against each site's ledger of previously seen values.

Values are matched exactly, per site. A ledger is either the ``view()`` of a stored ledger, which is queried in place,
or any DataFrame with ``site_id`` and ``value`` columns, which is shuffled. It may safely contain duplicates.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.operators.skew import skew_join, pick_per_key


class StoredLedger(Protocol):
    def drop_known(self, df: DataFrame, column: str) -> DataFrame: ...


def first_seen(
    df: DataFrame, column: str, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per site and value, along with any ``extra_aggs``."""
    return pick_per_key(df, ["site_id", column], order_by, *extra_aggs, last=False)


def one_per_value(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate by site and value, keeping the first row when ordered by the remaining columns."""
    order_by = [name for name in df.columns if name not in ("site_id", column)]
    return first_seen(df, column, order_by) if order_by else df.distinct()


def new_values(
    df: DataFrame, ledger: DataFrame | StoredLedger, column: str
) -> DataFrame:
    """Return the first row for each value that is not in its site's ledger."""
    return drop_known(one_per_value(df, column), ledger, column)


def drop_known(
    df: DataFrame, ledger: DataFrame | StoredLedger, column: str
) -> DataFrame:
    """Drop rows whose value is in the ledger. The input must already be grouped by site and value."""
    if isinstance(ledger, DataFrame):
        return df.join(
            _distinct_ledger_values(ledger, column), ["site_id", column], "left_anti"
        )
    return ledger.drop_known(df, column)


def with_in_ledger(df: DataFrame, ledger: DataFrame, column: str) -> DataFrame:
    """Add a boolean ``in_ledger`` column. The input must already be grouped by site and value."""
    known_df = _distinct_ledger_values(ledger, column).withColumn(
        "in_ledger", F.lit(True)
    )
    return df.join(known_df, ["site_id", column], "left").fillna({"in_ledger": False})


def label_seen(
    df: DataFrame,
    ledger: DataFrame | StoredLedger,
    column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Label the first occurrence of each value not ``in_ledger`` as ``added``, and all other rows as ``present``.

    ``order_by`` must have no ties. The first occurrence is found with an aggregate, since a window would sort all
    rows for a hot key in a single task.
    """
    first_seen_df = df.groupBy("site_id", column).agg(
        F.min(F.struct(*order_by)).alias("_first")
    )
    joined_df = skew_join(
        df, drop_known(first_seen_df, ledger, column), ["site_id", column]
    )
    label = F.when(F.struct(*order_by) == F.col("_first"), "added").otherwise("present")
    return joined_df.withColumns(
        {"in_ledger": F.col("_first").isNull(), "label": label}
    ).drop("_first")


def _distinct_ledger_values(ledger: DataFrame, column: str) -> DataFrame:
    return ledger.select("site_id", F.col("value").alias(column)).distinct()
