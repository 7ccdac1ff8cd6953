"""Skew-resistant ``lag`` and running totals that avoid processing a whole key in one task.

Rows are range-partitioned evenly by key and sort order, so a hot key spans many partitions. Window functions run
within each partition, and one row per partition propagates state across the boundary to the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crawlsift.operators.skew import pick_per_key
from crawlsift.scratch import materialize


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a total order within each key. Create instances with :func:`range_partition_rows`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_previous(self, name: str, *columns: str) -> "OrderedRows":
        """Add a struct of ``columns`` from the previous row with the same key, or null for the key's first row."""
        state = F.struct(*columns)
        lagged = self.sliced.withColumn(name, F.lag(state).over(self._within_slice()))
        return self._carry_over(
            lagged,
            self._slice_ends(self.sliced, state),
            name,
            F.coalesce(name, "_carried"),
        )

    def with_running_total(self, name: str, amount: Column) -> "OrderedRows":
        """Add the cumulative sum of ``amount`` per key, including the current row."""
        local_totals = self.sliced.withColumn(
            name, F.sum(amount).over(self._within_slice())
        )
        prefix_sum = F.sum("_carried").over(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        boundaries = self._slice_ends(local_totals, F.col(name)).withColumn(
            "_carried", prefix_sum
        )
        return self._carry_over(
            local_totals,
            boundaries,
            name,
            F.col(name) + F.coalesce("_carried", F.lit(0)),
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.keys).orderBy(*self.order)

    def _slice_ends(self, df: DataFrame, state: Column) -> DataFrame:
        sort_columns = [*self.keys, *self.order]
        boundaries = pick_per_key(
            df.select("_slice", *sort_columns, state.alias("_carried")),
            ["_slice"],
            sort_columns,
        )
        return boundaries.drop(*self.order)

    def _carry_over(
        self, df: DataFrame, boundaries: DataFrame, name: str, combined: Column
    ) -> "OrderedRows":
        # Every range bound is a row in its partition, so only the last partition can be empty.
        incoming_state = boundaries.withColumn("_slice", F.col("_slice") + 1)
        joined = df.join(incoming_state, ["_slice", *self.keys], "left")
        return replace(self, sliced=joined.withColumn(name, combined).drop("_carried"))


def range_partition_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedRows:
    """Range-partition rows by ``keys`` and ``order``. Keys must be non-null and ``order`` unique within each key.

    The result is materialized because range bounds are sampled and would change on recomputation.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    return OrderedRows(materialize(partitioned), keys, order)
