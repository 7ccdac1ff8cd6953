"""Helpers for reading, materializing and wrapping the DataFrames used by the operators."""

import pickle
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.operators.skew import skew_join, stored_bytes
from crawlsift.scratch import materialize
from crawlsift.session import defaults

# Adaptive query execution would coalesce a table of this size into one partition after every shuffle anyway.
# Coalescing it up front avoids those shuffles and the job that each one triggers.
ONE_TASK_BYTES = 2 * 1024 * 1024
SPLIT_BYTES = 32 * 1024 * 1024
MATERIALIZATION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class PickleByValue:
    """Broadcast wrapper that serializes a value with cloudpickle, so its classes need not be installed on executors.

    Tasks receive the unwrapped value.
    """

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small and has too few files to use the available cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        stored_bytes(docs) < parallelism * SPLIT_BYTES
        and 2 * len(docs.inputFiles()) <= parallelism
    )
    return docs.repartition(parallelism) if needs_repartition else docs


def stored(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage so they survive executor loss, and clean up the upstream shuffle files."""
    with defaults(rows.sparkSession, MATERIALIZATION_CONF):
        table = materialize(rows)
    return table.coalesce(1) if fits_single_task(table) else table


def fits_single_task(table: DataFrame) -> bool:
    return stored_bytes(table) <= ONE_TASK_BYTES


def add_group_aggregate(
    rows: DataFrame, key: str, name: str, aggregate: Column, single_task: bool
) -> DataFrame:
    """Add a column holding ``aggregate`` over all rows with the same key. The key must not be null.

    Uses a window function if ``single_task`` is set (see :func:`fits_single_task`). Otherwise, aggregates and joins the
    result back with a skew join, which splits hot keys.
    """
    if single_task:
        return rows.withColumn(name, aggregate.over(Window.partitionBy(key)))
    rows = stored(rows)
    return skew_join(rows, rows.groupBy(key).agg(aggregate.alias(name)), [key], "inner")


def wrap_rows(rows: DataFrame, *helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added helper columns."""
    return rows.select(F.struct("*").alias("row"), *helper_columns)


def unwrap_rows(rows: DataFrame, *results: str) -> DataFrame:
    """Flatten the ``row`` struct and append the ``results`` columns, which replace any fields with the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(*(F.col("row")[name].alias(name) for name in names), *results)
