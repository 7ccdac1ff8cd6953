"""Pack tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

:func:`split_into_pieces` tokenizes, :func:`assign_to_sequences` assigns each piece a sequence and offset, and
:func:`assemble_sequences` builds the sequences. The driver collects only a length histogram and broadcasts only the
packing plan computed from it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.arrays import split_buffer, iter_text_chunks, sizes_to_offsets
from crawlsift.llm.columns import document_id
from crawlsift.llm.frames import PickleByValue, stored, unwrap_rows, wrap_rows
from crawlsift.llm.packing_plan import PlacementRun, plan_packing
from crawlsift.llm.tokenizing import Tokenizer, split_words, encodable_text
from crawlsift.operators.skew import join_small_table

MAX_SEQUENCE_LENGTH = 2048
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_RUN_SCHEMA = pa.schema(
    {
        name: pa.bool_() if field_type is bool else pa.int64()
        for name, field_type in PlacementRun.__annotations__.items()
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences. See the three steps for how edge cases are handled."""
    return assemble_sequences(
        assign_to_sequences(
            split_into_pieces(docs, tokenizer, capacity, eos_id), capacity
        )
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A
    document within the capacity is one piece. A longer one is split so that every piece except the first is full. A
    null or empty text produces only ``eos_id``. Every row is treated as a document, even if its id is null or
    duplicated, and other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        PickleByValue(tokenizer)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"], broadcast_tokenizer.value)
            token_ids, word_offsets = words.token_ids(
                broadcast_tokenizer.value.encode_words(words.distinct)
            )
            doc_offsets = word_offsets[words.bounds]
            yield _build_piece_batch(
                chunk["doc_id"],
                np.insert(token_ids, doc_offsets[1:], eos_id),
                np.diff(doc_offsets) + 1,
                capacity,
            )

    return docs.select(document_id(), encodable_text(tokenizer.prefix)).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``; ``by_pattern`` flags pattern-filled sequences.

    Every row needs a ``length`` from 1 to the capacity; a null or out-of-range length raises ``ValueError``. Sequence
    ids start at 0. Rows of equal length, including duplicates, are assigned in storage order. Other columns are
    preserved unless they share a name with an output column. Empty input produces empty output.
    """
    # Rank pieces of equal length by their position within a partition plus the count from all preceding partitions.
    # This avoids skew: no task handles more pieces than it read, however common a length is.
    sorted_df = wrap_rows(pieces, F.col("length").cast("long")).sortWithinPartitions(
        "length"
    )
    indexed_df = stored(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_counts = indexed_df.groupBy("length", "part").agg(
        F.count("*").alias("count"), F.min("place").alias("first")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    partition_counts = stored(
        partition_counts.select(
            "length", "part", "count", (preceding_count - F.col("first")).alias("shift")
        )
    )

    plan = pa.Table.from_pylist(
        [
            run._asdict()
            for run in plan_packing(_build_length_histogram(partition_counts, capacity))
        ],
        _RUN_SCHEMA,
    )
    ranked_df = join_small_table(
        indexed_df, partition_counts, ["length", "part"], "inner"
    ).withColumn("rank", F.expr("place + shift"))
    joined_df = ranked_df.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length"
    )
    placement_cols = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV copies"),
        "offset": F.expr("offset + (rank - first_rank) % copies * length"),
    }
    return unwrap_rows(
        joined_df.filter("first_rank <= rank AND rank < end_rank").withColumns(
            placement_cols
        ),
        *placement_cols,
        "by_pattern",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, token ``ids`` and ``pieces`` for attention masking.

    A sequence cannot have more pieces than tokens, so the capacity bounds the size of every group.
    """
    metadata_cols = ["offset", "length", "doc_id", "piece"]
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*metadata_cols, "ids"))).alias(
        "pieces"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    return sequences.withColumns(
        {
            "ids": token_ids,
            "pieces": F.transform("pieces", lambda piece: piece.dropFields("ids")),
        }
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    end_offsets = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    piece_lengths = np.minimum(end_offsets, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": end_offsets - piece_lengths,
        "length": piece_lengths,
        "ids": split_buffer(token_ids, sizes_to_offsets(piece_lengths)).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _build_length_histogram(partition_counts: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        partition_counts.groupBy(length_bin).agg(F.sum("count")).collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram
