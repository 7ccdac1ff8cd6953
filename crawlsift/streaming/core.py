"""Shared streaming helpers: the file source, deduplication and query startup.

No job sets a watermark. Fetches may arrive days late and must still be counted, so state is retained indefinitely on
disk in RocksDB. Every sink is idempotent, which gives exactly-once semantics when restarting from a checkpoint.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlsift.session import defaults
from crawlsift.sources.tables import SCHEMAS

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all rows of a hot key would go to one task.
    Deduplicating each Arrow batch first leaves one row per key and batch to shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(range(len(batch)), pa.int64())
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def start(
    stream_df: DataFrame,
    sink: str | Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes to a Parquet directory or passes each micro-batch to a function.

    The query saves its progress in ``checkpoint``. It runs at ``trigger_interval``, such as ``"5 minutes"``. Without
    an interval, it processes all available data and stops.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration at startup.
    with defaults(stream_df.sparkSession, STATE_SETTINGS):
        if isinstance(sink, str):
            return writer.format("parquet").start(sink)
        return writer.foreachBatch(lambda batch_df, _: sink(batch_df)).start()
