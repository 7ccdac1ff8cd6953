"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared folder set by ``spark.checkpoint.dir``, which is optional only in local mode.
"""

import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crawlsift import files
from crawlsift.session import defaults

# A megabyte of compressed HTML takes seconds to parse, so use much smaller partitions than for other data.
PARSING_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# Storage path of each table that this application has materialized.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_application_folder(application_id: str, parent: str) -> str:
    name = f"crawlsift-{application_id}-{uuid4().hex[:8]}"
    return files.create_temporary_folder(SparkSession.active(), parent, name)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is kept until the application exits."""
    return f"{_get_application_folder(spark.sparkContext.applicationId, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, so it is computed only once.

    Downstream steps benefit from column pruning, and the planner picks join strategies from the table's actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[table] = path
    return table


def materialize_parsed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that parses HTML, using small partitions so stragglers don't leave cores idle."""
    with defaults(rows.sparkSession, PARSING_SETTINGS):
        return materialize(rows)


def materialize_in_buckets(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so joins on that key don't shuffle them.

    Each task writes one file per bucket for which it has rows.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    table = save_bucketed(rows.sparkSession, rows.write.bucketBy(count, key), path)
    _MATERIALIZED_PATHS[table] = path
    return table


def save_bucketed(spark: SparkSession, writer: DataFrameWriter, path: str) -> DataFrame:
    """Run a bucketed write to a new folder and return the resulting table."""
    return load_via_catalog(
        spark,
        lambda name: writer.saveAsTable(
            name, "parquet", path=files.qualify_path(spark, path)
        ),
    )


def load_via_catalog(
    spark: SparkSession, create_table: Callable[[str], object]
) -> DataFrame:
    """Load the external table that ``create_table`` registers under a generated name.

    Spark reads bucketing metadata only from the catalog. The catalog entry is dropped immediately, which does not
    affect the files or the returned DataFrame.
    """
    create_table(table_name := f"crawlsift_buckets_{uuid4().hex}")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def replace_materialized(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize a loop's next state, then delete the files of ``previous``, a result of :func:`materialize`."""
    table = materialize(rows)
    files.remove_temporary(rows.sparkSession, _MATERIALIZED_PATHS.pop(previous))
    return table


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files of materialized tables, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if table in _MATERIALIZED_PATHS:
            files.remove_temporary(table.sparkSession, _MATERIALIZED_PATHS.pop(table))


def run_concurrently[Result](
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that query planning for one overlaps with execution of another."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Wrapping once per thread gives each its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(
    spark: SparkSession, builders: Sequence[Callable[[], DataFrame]]
) -> list[DataFrame]:
    """Build and materialize independent DataFrames concurrently."""

    def build_and_materialize(builder: Callable[[], DataFrame]) -> DataFrame:
        return materialize(builder())

    return run_concurrently(
        spark, [partial(build_and_materialize, builder) for builder in builders]
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which is cheaper than a table for loop state with few columns."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return rows.checkpoint()
