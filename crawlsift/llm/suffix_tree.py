"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended. The root of the tree is the
smoothed unigram distribution of the training tokens. Deeper nodes are contexts of up to ``max_depth`` tokens. Every
sequence (n-gram) that occurs at least ``min_count`` times is considered, regardless of corpus size. Within sequences,
words below that threshold share a single symbol; only the unigram model distinguishes them.

Words, sequences and contexts grow with the corpus, so they are kept in DataFrames. The most frequent rows of a table
(the *head*) are broadcast and the rest (the *tail*) go through a shuffle join, which avoids skew from hot join keys.
The head cutoff affects only the query plan, never the model. Each token produces several sequences, so they are packed
into one array per hash bucket for the shuffle. Texts are never shuffled: they are encoded as symbols and stored in a
bucketed table, to which the symbols of their tail words are joined.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.arrays import (
    WordIndex,
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    hash_words,
    iter_text_chunks,
    sizes_to_offsets,
    splitmix64,
    split_words,
)
from crawlsift.llm.columns import document_id, make_struct, text_or_empty
from crawlsift.llm.frames import MATERIALIZATION_CONF, PickleByValue, stored
from crawlsift.scratch import delete_materialized, materialize_in_buckets
from crawlsift.session import defaults

# Reserved symbol IDs. Frequent words are numbered from FIRST_WORD. A sequence is stored as the bytes of its symbols.
START, END, RARE, FIRST_WORD = range(4)
SYMBOL = np.dtype(">u4")
# Maximum row count and maximum word length for a broadcast head.
HEAD_ROWS, HEAD_WORD_BYTES = 500_000, 48
# Maximum Bloom filter size, in 64-bit blocks. The filter drops most non-matching sequences before the shuffle.
SIEVE_BLOCKS = 2**21
# Per-task Bloom filters are merged in segments of this many blocks.
BLOOM_BLOCKS_PER_SEGMENT = 2**14
# Tokens per hash bucket when aggregating sequence counts. Bounds the size of each bucket.
TOKENS_PER_BUCKET = 500_000
# Bytes of text per hash bucket when aggregating word counts.
TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024
# Scored tokens or tail rows per bucket in the tail lookup, whichever gives more buckets.
TOKENS_PER_SEARCH = 3_000_000
ROWS_PER_SEARCH = 300_000
# Number of passes in the tail lookup. Each pass frees its shuffle files before the next one starts.
SEARCH_PASSES = 3
# Texts per group when summing the partial gains from the tail buckets.
ROWS_PER_PARTIAL_SUM = 8192
GAIN_COLUMNS = ("gain", "retained")
TEXT_CHUNK_BYTES = 5 * 1024 * 1024
ENCODED_CHUNK_BYTES = 1024 * 1024
SYMBOL_CHUNK_BYTES = 3 * 1024 * 1024
# Spread each task's texts over this many buckets to balance bucket sizes.
ROW_BUCKETS_PER_TASK = 4
SYMBOL_STORAGE_SETTINGS = MATERIALIZATION_CONF | {
    # Symbol frequencies are skewed but repeated runs are rare, so only a codec with entropy coding compresses them.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Allow a bucketed join on (shelf, row_id) when the table is bucketed by shelf alone.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
# Packed arrays use zstd for the same reason, but only when they average more than this many rows.
COMPRESSION_THRESHOLD_ROWS = 64
# Sequences per batch when probing the Bloom filter, small enough to keep their hashes in the CPU cache.
CACHED_ROWS = 8192


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters. ``additive`` smooths the root; other nodes get ``prior_weight`` pseudo-counts from their parent.

    A context is retained if its G statistic against its parent, twice its count times their Kullback-Leibler
    divergence, exceeds ``penalty`` times log(tokens) per degree of freedom; 1 is the Bayesian information criterion.
    """

    max_depth: int = 3
    min_count: int = 5
    penalty: float = 1.0
    prior_weight: float = 2.0
    additive: float = 0.1

    def __post_init__(self) -> None:
        if min(self.prior_weight, self.additive) <= 0:
            raise ValueError("Both smoothing weights must be positive")


@dataclass(frozen=True)
class UnigramModel:
    """The smoothed unigram distribution at the root of the tree. ``vocabulary`` holds each ``word`` and its ``count``.

    ``alphabet`` maps frequent words to symbols. ``singles`` holds each symbol as a sequence with its probability.
    """

    vocabulary: DataFrame
    alphabet: DataFrame
    singles: DataFrame
    train_texts: int
    train_tokens: int
    denominator: float
    settings: TreeSettings


@dataclass(frozen=True)
class SuffixTree(UnigramModel):
    """A fitted probabilistic suffix tree.

    ``gains`` has one row per ``sequence``: ``gain`` is what each occurrence adds to a text's unigram log10 probability,
    and ``retained`` is 1 for a retained context, else 0. The most frequent sequences are included even if both are 0.
    """

    gains: DataFrame


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every row. Nulls are treated as empty, and rows are not deduplicated.

    With empty input, the model contains only the unknown token and scores every text as 0.
    """
    root = _fit_root(docs, settings)
    encoded = _encode_texts(docs.select(text_or_empty().alias("text")), root.alphabet)
    tail_matches = stored(
        _lookup_tail_words(encoded, root.alphabet.where(~_is_head_word(root.alphabet)))
    )
    symbols = _with_tail_symbols(encoded, tail_matches)
    delete_materialized(encoded, tail_matches)
    levels = _fit_levels(root, symbols)
    delete_materialized(symbols)
    return _build_tree(root, levels)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``mean_depth`` for each row.

    ``base_score`` and ``score`` are log10 probabilities under the unigram model and the full tree. ``mean_depth`` is
    the mean length of the contexts used for ``score``. A null or empty text is a single end token, and long texts are
    not truncated. Each input row produces one output row regardless of its ID, so empty input gives empty output.
    Other input columns are ignored.
    """
    return _score_by_contexts(*_score_by_root(docs, tree), tree)


def fit_and_score(
    docs: DataFrame, is_training: Column, settings: TreeSettings = TreeSettings()
) -> tuple[SuffixTree, DataFrame]:
    """Combine :func:`fit_suffix_tree` on training rows and :func:`score_texts` on all rows, encoding each text once.

    ``is_training`` must be deterministic. Rows where it is null are scored but not used for training.
    """
    root = _fit_root(docs.where(is_training), settings)
    scores, symbols = _score_by_root(docs, root, is_training=is_training)
    tree = _build_tree(root, _fit_levels(root, symbols.where("is_training")))
    return tree, _score_by_contexts(scores, symbols, tree)


def _fit_root(docs: DataFrame, settings: TreeSettings) -> UnigramModel:
    texts = docs.select(text_or_empty().alias("text"))
    text_count, text_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    vocabulary = stored(_word_counts(texts, text_bytes))
    is_rare = F.col("count") < settings.min_count
    sums = (
        F.zeroifnull(F.sum(count))
        for count in ("count", F.when(is_rare, F.col("count")))
    )
    distinct, distinct_rare, word_count, rare_count = vocabulary.agg(
        F.count("*"), F.count_if(is_rare), *sums
    ).first()
    token_count = word_count + text_count
    denominator = token_count + settings.additive * (distinct + (text_count > 0) + 1)

    def make_unigram(symbol: Column, count: Column, words: int = 1) -> Column:
        sequence = F.unhex(F.lpad(F.hex(symbol), 2 * SYMBOL.itemsize, "0"))
        probability = (count + settings.additive * words) / denominator
        return make_struct(
            sequence=sequence, count=count.cast("long"), probability=probability
        )

    alphabet = _assign_symbols(vocabulary.where(~is_rare))
    special_tokens = [
        make_unigram(F.lit(symbol), F.lit(text_count)) for symbol in (START, END)
    ]
    special_tokens.append(
        make_unigram(F.lit(RARE), F.lit(rare_count), distinct_rare + 1)
    )
    unigrams = alphabet.select(
        F.inline(F.array(make_unigram(F.col("symbol"), F.col("count"))))
    )
    unigrams = unigrams.union(
        docs.sparkSession.range(1, numPartitions=1).select(
            F.inline(F.array(*special_tokens))
        )
    )
    return UnigramModel(
        vocabulary, alphabet, unigrams, text_count, token_count, denominator, settings
    )


def _fit_levels(root: UnigramModel, symbols: DataFrame) -> list[DataFrame]:
    """Return the smoothed frequent sequences of each length. The first level is empty, to support a root-only tree."""
    level = root.singles
    settings = root.settings
    texts = symbols.select("text", "late")
    levels = [
        _smooth_probabilities(level.drop("probability").limit(0), level, settings)
    ]
    for length in range(2, settings.max_depth + 2):
        bloom_filter = _build_bloom_filter(level) if length > 2 else None
        counts = stored(
            _frequent_sequences(
                texts, length, bloom_filter, settings.min_count, root.train_tokens
            )
        )
        levels.append(level := stored(_smooth_probabilities(counts, level, settings)))
        delete_materialized(counts)
    return levels


def _build_tree(root: UnigramModel, levels: list[DataFrame]) -> SuffixTree:
    gains = _compute_gains(
        reduce(DataFrame.unionByName, levels),
        math.log(max(root.train_tokens, 2)),
        root.settings,
    )
    delete_materialized(*levels)
    return SuffixTree(**vars(root), gains=gains)


def _score_by_root(
    docs: DataFrame, root: UnigramModel, **flags: Column
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames keyed by ``row_id``: token counts with ``base_score``, and encoded texts with ``flags``."""

    def unigram_log_prob(count: Column) -> Column:
        return F.log10((count + root.settings.additive) / root.denominator)

    texts = docs.select(
        document_id(),
        text_or_empty().alias("text"),
        *(flags[name].alias(name) for name in flags),
    )
    encoded = _encode_texts(
        texts, root.alphabet, word_score := unigram_log_prob(F.col("count"))
    )
    doc_stats = stored(
        encoded.select(
            "row_id",
            "doc_id",
            "n_tokens",
            "base_score",
            F.size("others").alias("others"),
        )
    )
    rare_words = root.vocabulary.where(F.col("count") < root.settings.min_count)
    tail_words = root.alphabet.where(~_is_head_word(root.alphabet)).unionByName(
        rare_words, allowMissingColumns=True
    )
    tail_matches = stored(_lookup_tail_words(encoded, tail_words, word_score))
    symbols = _with_tail_symbols(encoded, tail_matches, *flags)
    delete_materialized(encoded)

    unknown_count = F.col("others") - F.zeroifnull("found")
    word_scores = (
        F.col("base_score")
        + F.zeroifnull("their_score")
        + unknown_count * unigram_log_prob(F.lit(0))
    )
    scores = doc_stats.join(_without_broadcast(tail_matches), "row_id", "left").select(
        "row_id",
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - unknown_count - int(not root.train_texts)).alias(
            "n_known"
        ),
        (word_scores + unigram_log_prob(F.lit(root.train_texts))).alias("base_score"),
    )
    return scores, symbols


def _score_by_contexts(
    scores: DataFrame, symbols: DataFrame, tree: SuffixTree
) -> DataFrame:
    """Add ``score`` and ``mean_depth`` to the scores from :func:`_score_by_root`. Deletes the stored ``symbols``."""
    in_head = _in_head(tree.gains)
    token_count = symbols.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0]
    bucket_count = math.ceil(
        max(token_count / TOKENS_PER_SEARCH, tree.gains.count() / ROWS_PER_SEARCH, 1)
    )
    with defaults(symbols.sparkSession, SYMBOL_STORAGE_SETTINGS):
        head_output = stored(
            _score_head(symbols, tree.gains.where(in_head), tree, bucket_count)
        )
    delete_materialized(symbols)
    candidates = head_output.where("row_id IS NULL")
    passes = range(min(SEARCH_PASSES, bucket_count))
    tail_gains = [
        stored(_score_tail(candidates, tree.gains.where(~in_head), bucket_count, i))
        for i in passes
    ]
    parts = reduce(
        DataFrame.union,
        tail_gains,
        head_output.where("row_id IS NOT NULL").select("row_id", *GAIN_COLUMNS),
    )
    gains = stored(
        parts.groupBy("row_id").agg(*(F.sum(name).alias(name) for name in GAIN_COLUMNS))
    )
    delete_materialized(head_output, *tail_gains)
    score_columns = {
        "score": F.col("base_score") + F.col("gain"),
        "mean_depth": F.col("retained") / F.col("n_tokens"),
    }
    return (
        scores.join(gains, "row_id")
        .withColumns(score_columns)
        .drop("row_id", *GAIN_COLUMNS)
    )


def _word_counts(texts: DataFrame, text_bytes: int) -> DataFrame:
    """Return each ``word`` with its ``count``. A chunk's distinct words are shuffled as one string per bucket."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    bucket_count = max(math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), 16 * parallelism)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, TEXT_CHUNK_BYTES):
            words, counts = pc.value_counts(split_words(chunk["text"])[0]).flatten()
            buckets, order = _sort_with_indices(
                _hashes_to_buckets(hash_words(words), bucket_count)
            )
            bucket_ids, sizes = np.unique(buckets, return_counts=True)
            joined_words = pc.binary_join(
                to_list_array(words.take(order), sizes), pa.scalar(" ", words.type)
            )
            packed_counts = to_binary_array(
                counts.to_numpy()[order].astype(SYMBOL)[:, None], sizes
            )
            yield pa.record_batch(
                {"bucket": bucket_ids, "words": joined_words, "counts": packed_counts}
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        dict_encoded = (
            pc.ascii_split_whitespace(bucket["words"].combine_chunks())
            .flatten()
            .dictionary_encode()
        )
        sums = np.bincount(
            dict_encoded.indices.to_numpy(),
            _as_windows(bucket["counts"].combine_chunks(), 1)[:, 0],
        )
        return pa.table(
            [dict_encoded.dictionary, sums.astype(np.int64)], ["word", "count"]
        )

    partial_counts = texts.mapInArrow(
        count_partition, "bucket long, words string, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "word string, count long"
    )


def _assign_symbols(words: DataFrame) -> DataFrame:
    """Assign each word a ``symbol`` by frequency rank, so texts encode to mostly small integers that compress well."""
    row_index = F.monotonically_increasing_id() % 2**33
    ranked = words.orderBy(F.desc("count"), "word")
    indexed = stored(
        ranked.withColumns({"part": F.spark_partition_id(), "place": row_index})
    )
    sizes = dict(indexed.groupBy("part").count().collect())
    offsets = FIRST_WORD + sizes_to_offsets(
        np.array([sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)])
    )
    symbol = F.lit(offsets.tolist())[F.col("part")] + F.col("place")
    return indexed.select("word", "count", symbol.cast("int").alias("symbol"))


def _in_head(df: DataFrame) -> Column:
    """Return a predicate that selects at most ``HEAD_ROWS`` rows with the highest ``count``."""
    total_rows = 0
    for count, size in sorted(
        df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (total_rows := total_rows + size) > HEAD_ROWS:
            return F.col("count") > count
    return F.lit(True)


def _is_head_word(alphabet: DataFrame) -> Column:
    return _in_head(alphabet) & (F.octet_length("word") <= HEAD_WORD_BYTES)


def _encode_texts(
    texts: DataFrame, alphabet: DataFrame, word_score: Column | float = 0.0
) -> DataFrame:
    """Encode each ``text`` as symbols from START to END, adding ``row_id`` and the bucketing key ``shelf``.

    ``base_score`` covers head words only. All remaining words are encoded as RARE and listed in order in ``others``.
    """
    head = alphabet.where(_is_head_word(alphabet)).select(
        "word", "symbol", F.lit(word_score).alias("score")
    )
    head_bc = texts.sparkSession.sparkContext.broadcast(head.toArrow())

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_index = WordIndex(head_bc.value["word"].combine_chunks())
        # Missing words have index -1, which selects the defaults appended here.
        symbol_ids = np.append(head_bc.value["symbol"], RARE)
        scores = np.append(head_bc.value["score"], 0.0)
        for chunk in iter_text_chunks(batches, ENCODED_CHUNK_BYTES):
            words, text_idx = split_words(chunk["text"])
            idx = word_index.positions(words)
            offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
            symbols = np.insert(
                symbol_ids[idx],
                np.repeat(offsets, 2)[1:-1],
                np.tile([START, END], len(chunk)),
            )
            columns = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            } | {
                "text": to_binary_array(
                    symbols.astype(SYMBOL)[:, None], np.diff(offsets) + 2
                ),
                "n_tokens": np.diff(offsets) + 1,
                "base_score": np.bincount(text_idx, scores[idx], len(chunk)).astype(
                    float
                ),
                "others": to_list_array(
                    words.filter(idx < 0),
                    np.bincount(text_idx[idx < 0], minlength=len(chunk)),
                ),
            }
            yield pa.record_batch(columns)

    extra_ddl = "".join(
        f"{name} {dtype}, " for name, dtype in texts.drop("text").dtypes
    )
    encoded = texts.mapInArrow(
        encode_partition,
        f"{extra_ddl}text binary, n_tokens long, base_score double, others array<string>",
    )
    bucket_key = (
        F.spark_partition_id() * ROW_BUCKETS_PER_TASK
        + F.col("row_id") % ROW_BUCKETS_PER_TASK
    )
    keyed = encoded.withColumn("row_id", F.monotonically_increasing_id()).withColumn(
        "shelf", bucket_key
    )
    with defaults(spark := texts.sparkSession, SYMBOL_STORAGE_SETTINGS):
        return materialize_in_buckets(
            keyed, "shelf", int(spark.conf.get("spark.sql.shuffle.partitions"))
        )


def _lookup_tail_words(
    encoded: DataFrame, words: DataFrame, word_score: Column | float = 0.0
) -> DataFrame:
    """Join each text's non-head words to ``words`` and aggregate the matches by ``row_id``.

    ``found`` is the match count, ``their_score`` is the total score, and ``late`` lists the positions and symbols.
    """
    exploded = encoded.select(
        "shelf", "row_id", F.posexplode("others").alias("place", "word")
    )
    matches = (exploded.limit(0) if words.isEmpty() else exploded).join(
        _without_broadcast(words), "word"
    )
    # Most matches are rare words with no symbol. Pre-aggregate them to shrink the input to the slow collect_list.
    has_symbol = F.col("symbol").isNotNull()
    grouped = matches.groupBy(
        "shelf", "row_id", "symbol", F.when(has_symbol, F.col("place")).alias("place")
    )
    sums = grouped.agg(
        F.count("*").alias("found"), F.sum(F.lit(word_score)).alias("their_score")
    )
    symbols = F.collect_list(F.when(has_symbol, F.struct("place", "symbol"))).alias(
        "late"
    )
    return sums.groupBy("shelf", "row_id").agg(
        symbols, *(F.sum(name).alias(name) for name in ("found", "their_score"))
    )


def _with_tail_symbols(
    encoded: DataFrame, tail_matches: DataFrame, *kept: str
) -> DataFrame:
    with defaults(encoded.sparkSession, SYMBOL_STORAGE_SETTINGS):
        joined = encoded.join(
            _without_broadcast(tail_matches), ["shelf", "row_id"], "left"
        )
        return stored(joined.select("row_id", "n_tokens", "text", "late", *kept))


def _without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: ``df`` grows with the corpus and is far larger as a broadcast hash table than on disk."""
    return df.hint("merge")


def _flatten_symbols(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's concatenated symbols, with tail symbols filled in, and the text index of each symbol."""
    symbols = np.frombuffer(bytearray().join(chunk["text"].to_pylist()), SYMBOL)
    text_idx = np.repeat(
        np.arange(len(chunk)),
        pc.binary_length(chunk["text"]).to_numpy() // SYMBOL.itemsize,
    )
    rare_idx = np.flatnonzero(symbols == RARE)
    positions, tail_symbols = (
        field.to_numpy() for field in chunk["late"].flatten().flatten()
    )
    symbols[
        rare_idx[
            np.searchsorted(
                text_idx[rare_idx], pc.list_parent_indices(chunk["late"]).to_numpy()
            )
            + positions
        ]
    ] = tail_symbols
    return symbols, text_idx


def _sliding_windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a view with one row per sliding window of ``length`` symbols. Windows may cross text boundaries."""
    return (
        sliding_window_view(symbols, length)
        if len(symbols) >= length
        else np.empty((0, length), SYMBOL)
    )


def _within_text(text_idx: np.ndarray, length: int) -> np.ndarray:
    end_text_idx = text_idx[length - 1 :]
    return text_idx[: len(end_text_idx)] == end_text_idx


def _as_sequences(windows: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        np.ascontiguousarray(windows), np.ones(len(windows), np.int64)
    )


def _as_windows(sequences: pa.BinaryArray, length: int) -> np.ndarray:
    return get_bytes_and_offsets(sequences)[0].view(SYMBOL).reshape(-1, length)


def _pack(rows: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Serialize a symbol matrix into one binary value per consecutive group of ``sizes`` rows.

    Groups are either stored raw (``zipped_rows`` is 0) or byte-transposed and compressed (it is their row count).
    """
    if len(rows) <= COMPRESSION_THRESHOLD_ROWS * len(sizes):
        return {
            "packed": to_binary_array(rows, sizes),
            "zipped_rows": np.zeros_like(sizes),
        }
    runs = np.split(rows.view(np.uint8), sizes_to_offsets(sizes)[1:-1])
    codec = pa.Codec("zstd")
    return {
        "packed": pa.array(
            [codec.compress(run.T.ravel(), asbytes=True) for run in runs]
        ),
        "zipped_rows": sizes,
    }


def _unpack(packed: pa.Table, width: int) -> np.ndarray:
    """Deserialize packed arrays into one matrix, with the uncompressed rows first and the compressed rows after."""
    runs = [
        _as_windows(
            packed.filter(pc.field("zipped_rows") == 0)["packed"].combine_chunks(),
            width,
        )
    ]
    for record in (
        packed.filter(pc.field("zipped_rows") > 0)
        .select(["packed", "zipped_rows"])
        .to_pylist()
    ):
        byte_planes = pa.decompress(
            record["packed"], record["zipped_rows"] * width * SYMBOL.itemsize, "zstd"
        )
        runs.append(
            np.frombuffer(byte_planes, np.uint8)
            .reshape(-1, record["zipped_rows"])
            .T.copy()
            .view(SYMBOL)
        )
    return np.concatenate(runs, dtype=SYMBOL)


def _group_by_length(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``sequence`` length and yield each group with its symbol matrix."""
    lengths = pc.binary_length(batch["sequence"]).to_numpy() // SYMBOL.itemsize
    for length in np.unique(lengths).tolist():
        rows = batch.filter(lengths == length)
        yield rows, _as_windows(rows["sequence"], length)


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    """Hash windows for bucketing and Bloom filters. Collisions are safe because sequences are compared by symbol."""
    hashes = np.ones(len(windows), np.uint64)
    for symbols in windows.T:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += symbols
    return splitmix64(hashes)


def _hashes_to_buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map each hash to a bucket ID in ``[0, count)``, preserving hash order."""
    return ((hashes >> 32) * count >> 32).view(np.int64)


def _sort_with_indices(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort bucket IDs and return them with their original indices."""
    keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    return keys >> 32, keys & (2**32 - 1)


def _pre_aggregate_sequences(
    windows: np.ndarray, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort sequences by hash and run-length encode them. Return rows of symbols plus count, and their bucket IDs."""
    index_mask = np.uint64(2 ** len(windows).bit_length() - 1)
    keys = np.sort(
        _hash_windows(windows) & ~index_mask | np.arange(len(windows), dtype=np.uint64)
    )
    sorted_windows = windows.take((keys & index_mask).view(np.int64), axis=0)
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = reduce(
        np.logical_or, (symbols[1:] != symbols[:-1] for symbols in sorted_windows.T)
    )
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(keys)).astype(SYMBOL)
    sequence_counts = np.hstack(
        [sorted_windows.take(run_starts, axis=0), counts[:, None]], dtype=SYMBOL
    )
    return sequence_counts, _hashes_to_buckets(keys[run_starts], bucket_count)


def _frequent_sequences(
    texts: DataFrame,
    length: int,
    bloom_filter: np.ndarray | None,
    min_count: int,
    token_count: int,
) -> DataFrame:
    """Return each ``sequence`` of ``length`` symbols that occurs at least ``min_count`` times, with its ``count``.

    ``bloom_filter`` holds the previous level's frequent sequences. A sequence whose prefix or suffix is not in it
    cannot be frequent and is pruned. A chunk's counts are shuffled as one packed array per bucket, because the
    overhead of one row per sequence would exceed the cost of counting it.
    """
    sc = texts.sparkSession.sparkContext
    bloom_filter_bc = sc.broadcast(bloom_filter)
    bucket_count = max(
        math.ceil(token_count / TOKENS_PER_BUCKET), 16 * sc.defaultParallelism
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, SYMBOL_CHUNK_BYTES):
            symbols, text_idx = _flatten_symbols(chunk)
            is_candidate = _within_text(text_idx, length)
            if bloom_filter_bc.value is not None:
                maybe_frequent = _might_contain(
                    _sliding_windows(symbols, length - 1), bloom_filter_bc.value
                )
                is_candidate &= maybe_frequent[:-1] & maybe_frequent[1:]
            sequence_counts, buckets = _pre_aggregate_sequences(
                _sliding_windows(symbols, length).compress(is_candidate, axis=0),
                bucket_count,
            )
            bucket_ids, sizes = np.unique(buckets, return_counts=True)
            yield pa.record_batch(
                {"bucket": bucket_ids} | _pack(sequence_counts, sizes)
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        sequence_counts = _unpack(bucket, length + 1)
        dict_encoded = _as_sequences(sequence_counts[:, :-1]).dictionary_encode()
        sums = np.bincount(
            dict_encoded.indices.to_numpy(), sequence_counts[:, -1]
        ).astype(np.int64)
        return pa.table([dict_encoded.dictionary, sums], ["sequence", "count"]).filter(
            sums >= min_count
        )

    partial_counts = texts.mapInArrow(
        count_partition, "bucket long, packed binary, zipped_rows long"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "sequence binary, count long"
    )


def _drop_leading_symbols(name: str, symbol_count: int = 1) -> Column:
    return F.substr(name, F.lit(symbol_count * SYMBOL.itemsize + 1))


def _context() -> Column:
    """Return ``sequence`` without its last symbol. Computed on demand to avoid shuffling an extra column."""
    return F.substr("sequence", F.lit(1), F.length("sequence") - SYMBOL.itemsize)


def _smooth_probabilities(
    counts: DataFrame, prev_level: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Add the ``probability`` of each sequence's last symbol given its context, and the context count as ``visits``.

    The estimate is smoothed towards ``expected``, the probability under the parent context. The prefix and suffix of a
    frequent sequence are also frequent, so both joins to ``prev_level`` always match. Adaptive query execution splits
    the skewed partitions caused by the most common join keys.
    """
    parents = _without_broadcast(
        prev_level.selectExpr("sequence AS suffix", "probability AS expected")
    )
    contexts = _without_broadcast(
        prev_level.selectExpr("sequence AS context", "count AS visits")
    )
    joined = counts.join(
        parents, _drop_leading_symbols("sequence") == F.col("suffix")
    ).drop("suffix")
    joined = joined.join(contexts, _context() == F.col("context")).drop("context")
    weight = settings.prior_weight
    return joined.withColumn(
        "probability",
        (F.col("count") + weight * F.col("expected")) / (F.col("visits") + weight),
    )


def _compute_gains(
    sequences: DataFrame, log_tokens: float, settings: TreeSettings
) -> DataFrame:
    """Prune contexts with a G-test against their parent, then compute per-sequence gains for the retained ones.

    A context adds its backoff weight, ``escape``, to its parent's log10 probability of the next symbol. A frequent
    sequence in that context cancels the backoff weight and adds its own log ratio. The gains along a path therefore
    sum to the prediction of the longest retained context.
    """
    observed = F.col("count")
    expected = F.col("expected")
    visits = F.col("visits")
    weight = settings.prior_weight
    # Pool all symbols that are not frequent after a context into one extra cell of the test.
    other_observed = visits - F.sum(observed)
    other_expected = F.greatest(1 - F.sum(expected), F.lit(1e-15))
    other_fraction = F.greatest(other_observed, F.lit(1)) / visits
    divergence = F.sum(
        observed * F.log(observed / (visits * expected))
    ) + other_observed * F.log(other_fraction / other_expected)
    context_stats = stored(
        sequences.groupBy(_context().alias("context"), "visits").agg(
            (2 * divergence > settings.penalty * log_tokens * F.count("*")).alias(
                "diverges"
            ),
            F.log10(
                (other_observed / other_expected + weight) / (visits + weight)
            ).alias("escape"),
        )
    )

    # Keep all ancestors of a retained context, even those that failed the test themselves.
    suffixes = F.array(
        "context",
        *(_drop_leading_symbols("context", n) for n in range(1, settings.max_depth)),
    )
    retained_keys = (
        context_stats.where("diverges")
        .select(F.explode(suffixes).alias("context"))
        .distinct()
    )
    contexts = stored(
        context_stats.join(_without_broadcast(retained_keys), "context", "left_semi")
    )
    delete_materialized(context_stats)
    ratios = sequences.select(
        "sequence", "count", F.log10(F.col("probability") / expected).alias("ratio")
    )
    retained = ratios.join(
        _without_broadcast(contexts.select("context", "escape")),
        _context() == F.col("context"),
    )
    # Always include the most frequent sequences: a Bloom filter false positive on one would skew a tail bucket.
    most_frequent = sequences.where(_in_head(sequences)).select(
        "sequence", "count", F.lit(0.0), F.lit(0)
    )
    gains = stored(
        retained.select("sequence", "count", F.col("ratio") - F.col("escape"), F.lit(0))
        .union(contexts.select("context", "visits", "escape", F.lit(1)))
        .union(most_frequent)
        .toDF("sequence", "count", "gain", "retained")
        .groupBy("sequence", "count")
        .agg(F.sum("gain").alias("gain"), F.sum("retained").alias("retained"))
    )
    delete_materialized(contexts)
    return gains


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter with two bits set per ``sequence``. It allows false positives, never negatives."""
    block_count = min(df.count() // 4 + 1, SIEVE_BLOCKS)

    def build_bitset(positions: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        bitset = np.zeros(block_count, np.int64)
        for blocks, bits in positions:
            np.bitwise_or.at(bitset, blocks, bits)
        return bitset

    def to_segments(bitset: np.ndarray) -> pa.RecordBatch:
        idx = np.flatnonzero(bitset)
        segment_ids, sizes = np.unique(
            idx // BLOOM_BLOCKS_PER_SEGMENT, return_counts=True
        )
        return pa.record_batch(
            {"slab": segment_ids}
            | _pack(np.column_stack([idx, bitset[idx]]).view(SYMBOL), sizes)
        )

    def merge_segments(segments: Iterable[pa.RecordBatch]) -> np.ndarray:
        width = 2 * np.dtype(np.int64).itemsize // SYMBOL.itemsize
        return build_bitset(
            _unpack(pa.table(batch), width).view(np.int64).T for batch in segments
        )

    def build_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            windows for batch in batches for _, windows in _group_by_length(batch)
        )
        yield to_segments(
            build_bitset(
                _bloom_filter_positions(windows, block_count) for windows in sequences
            )
        )

    def merge(segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_segments(merge_segments(segments))

    schema = "slab long, packed binary, zipped_rows long"
    segments = (
        df.select("sequence")
        .mapInArrow(build_partial, schema)
        .repartition("slab")
        .mapInArrow(merge, schema)
    )
    with defaults(df.sparkSession, MATERIALIZATION_CONF):
        return merge_segments(segments.toArrow().to_batches())


def _bloom_filter_positions(
    windows: np.ndarray, block_count: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = _hash_windows(windows)
    bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
    return _hashes_to_buckets(hashes, block_count), bits.view(np.int64)


def _might_contain(windows: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    mask = np.empty(len(windows), bool)
    for start in range(0, len(windows), CACHED_ROWS):
        blocks, bits = _bloom_filter_positions(
            windows[start : start + CACHED_ROWS], len(bloom_filter)
        )
        mask[start : start + CACHED_ROWS] = bloom_filter[blocks] & bits == bits
    return mask


class _GainTable:
    """Lookup table of gains for sequences of a single length, keyed by their symbols."""

    def __init__(self, rows: pa.Table, length: int):
        self.windows = _as_windows(rows["sequence"].combine_chunks(), length)
        # Missing sequences have index -1, which selects the zero appended here.
        self.gains = {name: np.append(rows[name], 0.0) for name in GAIN_COLUMNS}

    @cached_property
    def _prefixes(self) -> list[pd.Index]:
        """One index of distinct prefixes per length from 2, keyed by the parent prefix's code and the last symbol."""
        codes = self.windows[:, 0].astype(np.int64)
        indexes = []
        for symbols in (
            self.windows.T[1:] if self.windows.shape[1] > 1 else self.windows.T
        ):
            codes, prefixes = pd.factorize(codes << 32 | symbols)
            indexes.append(pd.Index(prefixes))
        return indexes

    def positions(self, windows: np.ndarray) -> np.ndarray:
        codes = windows[:, 0].astype(np.int64)
        for prefixes, symbols in zip(self._prefixes, windows.T[-len(self._prefixes) :]):
            codes = prefixes.get_indexer(codes << 32 | symbols)
        return codes


def _score_head(
    texts: DataFrame, head: DataFrame, tree: SuffixTree, bucket_count: int
) -> DataFrame:
    """Score texts against the broadcast head and emit the candidate sequences for the tail lookup.

    Rows with a ``row_id`` hold that text's head gains. The other rows hold the packed candidates of one ``length`` and
    ``bucket``, with the source texts in ``row_ids`` and the number of candidates from each in ``sizes``.
    """
    rows = head.drop("count").toArrow()
    lengths = range(1, tree.settings.max_depth + 2)
    sizes = pc.binary_length(rows["sequence"])
    heads = {
        length: _GainTable(
            rows.filter(pc.equal(sizes, length * SYMBOL.itemsize)), length
        )
        for length in lengths
    }
    model_bc = texts.sparkSession.sparkContext.broadcast(
        PickleByValue((heads, _build_bloom_filter(tree.gains)))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, SYMBOL_CHUNK_BYTES):
            yield from _score_head_chunk(
                chunk, *model_bc.value, bucket_count
            ).to_batches()

    candidate_ddl = "bucket long, length long, packed binary, zipped_rows long, row_ids array<long>, sizes array<long>"
    return texts.mapInArrow(
        score_partition, f"row_id long, gain double, retained double, {candidate_ddl}"
    )


def _score_head_chunk(
    chunk: pa.RecordBatch,
    heads: dict[int, _GainTable],
    bloom_filter: np.ndarray,
    bucket_count: int,
) -> pa.Table:
    symbols, symbol_text_idx = _flatten_symbols(chunk)
    sums = {name: np.zeros(len(chunk)) for name in GAIN_COLUMNS}
    candidates = []
    row_ids = chunk["row_id"].to_numpy()
    for length, head in heads.items():
        windows = _sliding_windows(symbols, length)
        starts = np.flatnonzero(
            _within_text(symbol_text_idx, length)
            & _might_contain(windows, bloom_filter)
        )
        filtered = windows.take(starts, axis=0)
        text_idx = symbol_text_idx[starts]
        positions = head.positions(filtered)
        text_starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        for name, values in sums.items():
            values[text_idx[text_starts]] += np.add.reduceat(
                head.gains[name][positions], text_starts
            )
        unmatched = np.flatnonzero(positions < 0)
        candidates.append(
            _pack_by_bucket(
                filtered.take(unmatched, axis=0),
                row_ids[text_idx[unmatched]],
                bucket_count,
            )
        )
    return pa.concat_tables(
        [pa.table({"row_id": row_ids, **sums}), *candidates], promote_options="default"
    )


def _buckets_of(windows: np.ndarray, bucket_count: int) -> np.ndarray:
    return _hashes_to_buckets(_hash_windows(windows), bucket_count)


def _pack_by_bucket(
    windows: np.ndarray, row_ids: np.ndarray, bucket_count: int
) -> pa.Table:
    buckets, order = _sort_with_indices(_buckets_of(windows, bucket_count))
    row_ids = row_ids[order]
    is_start = np.diff(buckets, prepend=-1) != 0
    bucket_starts = np.flatnonzero(is_start)
    run_starts = np.flatnonzero(is_start | (np.diff(row_ids, prepend=-1) != 0))
    runs_per_bucket = np.diff(
        np.searchsorted(run_starts, bucket_starts), append=len(run_starts)
    )
    columns = {
        "bucket": buckets[bucket_starts],
        "length": np.full(len(bucket_starts), windows.shape[1]),
        **_pack(windows.take(order, axis=0), np.diff(bucket_starts, append=len(order))),
        "row_ids": to_list_array(row_ids[run_starts], runs_per_bucket),
        "sizes": to_list_array(np.diff(run_starts, append=len(order)), runs_per_bucket),
    }
    return pa.table(columns)


def _score_tail(
    candidates: DataFrame, tail: DataFrame, bucket_count: int, turn: int
) -> DataFrame:
    """Sum the tail gains per ``row_id`` over the buckets assigned to pass number ``turn``.

    Most texts have matches in most buckets, so the partial sums are also packed into arrays for the shuffle.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, windows in _group_by_length(batch):
                buckets = _buckets_of(windows, bucket_count)
                yield rows.append_column("bucket", pa.array(buckets)).filter(
                    buckets % SEARCH_PASSES == turn
                )

    def lookup_gains(bucket_candidates: pa.Table, bucket_gains: pa.Table) -> pa.Table:
        partial_sums = [
            pa.table(
                {"row_id": np.empty(0, np.int64)}
                | dict.fromkeys(GAIN_COLUMNS, np.empty(0))
            )
        ]
        for length in bucket_candidates["length"].unique().to_pylist():
            group = bucket_candidates.filter(pc.field("length") == length).sort_by(
                "zipped_rows"
            )
            has_length = (
                pc.binary_length(pc.field("sequence")) == length * SYMBOL.itemsize
            )
            gain_table = _GainTable(bucket_gains.filter(has_length), length)
            positions = gain_table.positions(_unpack(group, length))
            starts = sizes_to_offsets(np.array(pc.list_flatten(group["sizes"])))[:-1]
            sums = {
                name: np.add.reduceat(gain_table.gains[name][positions], starts)
                for name in GAIN_COLUMNS
            }
            partial_sums.append(
                pa.table({"row_id": pc.list_flatten(group["row_ids"])} | sums)
            )
        row_gains = _sum_gains_by_row(pa.concat_tables(partial_sums))
        batch_ids, sizes = np.unique(
            np.array(row_gains["row_id"]) // ROWS_PER_PARTIAL_SUM, return_counts=True
        )
        list_columns = {
            name: to_list_array(row_gains[name].combine_chunks(), sizes)
            for name in row_gains.schema.names
        }
        return pa.table({"batch": batch_ids} | list_columns)

    def merge_gains(shares: pa.Table) -> pa.Table:
        return _sum_gains_by_row(
            pa.table(
                {
                    name: pc.list_flatten(shares[name])
                    for name in ("row_id", *GAIN_COLUMNS)
                }
            )
        )

    tail = tail.select("sequence", *GAIN_COLUMNS)
    bucketed_tail = tail.mapInArrow(
        assign_buckets, f"{tail.schema.toNullable().toDDL()}, bucket long"
    )
    cogrouped = (
        candidates.where(F.col("bucket") % SEARCH_PASSES == turn)
        .groupBy("bucket")
        .cogroup(bucketed_tail.groupBy("bucket"))
    )
    partial_gains = cogrouped.applyInArrow(
        lookup_gains,
        "batch long, row_id array<long>, gain array<double>, retained array<double>",
    )
    return partial_gains.groupBy("batch").applyInArrow(
        merge_gains, "row_id long, gain double, retained double"
    )


def _sum_gains_by_row(shares: pa.Table) -> pa.Table:
    sums = shares.group_by("row_id", use_threads=False).aggregate(
        [(name, "sum") for name in GAIN_COLUMNS]
    )
    return pa.table(
        {"row_id": sums["row_id"]}
        | {name: sums[f"{name}_sum"] for name in GAIN_COLUMNS}
    ).sort_by("row_id")
