"""Find passages of benchmark items in training documents, and remove the passages or the documents.

Both inputs are normalized by lowercasing ASCII letters and splitting on non-alphanumeric ASCII characters. An item's
*windows* are its word n-grams of length ``window``; a shorter item is one window, and an item without words has none.
Their hashes are broadcast as a blocked Bloom filter, with two bits per hash in a table of 64-bit slots. Document
windows probe the filter during the corpus scan, and the few candidates are verified by a join on the exact words. Only
those candidates and one row per document are shuffled.

The corpus is scanned once, regardless of benchmark size. The filter never exceeds ``broadcast_bytes``: a fuller filter
only produces more candidates to verify. At the default size, two million windows give a 0.2% false positive rate.
"""

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.columns import (
    bind_once,
    document_id,
    find_all,
    make_struct,
    text_or_empty,
    total,
)
from crawlsift.llm.frames import stored, unwrap_rows, wrap_rows
from crawlsift.operators.skew import skew_join, join_small_table

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WINDOW_WORDS = 10
BROADCAST_BYTES = 64 * 1024 * 1024
# Memory footprint of one Bloom filter slot in a broadcast table.
SLOT_BYTES = 40
# Each scanned row references a single block of words, so row size is independent of document length.
BLOCK_WORDS = 256
# Rows are keyed by id and text hash, so ids may be duplicated or null.
DOCUMENT_KEY_COLUMN = "document"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``n_words``, contaminated ``spans``, matched word count ``n_hit`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Spans are merged ranges of word indices, end exclusive, and item ids are
    sorted as strings. Null and empty texts have no words or matches, and texts are never truncated. An item with a null
    id still matches but is not listed. Rows are deduplicated by id (including null) and text. Other columns are
    ignored. An empty benchmark matches nothing, and empty input yields an empty result.
    """
    windows = _build_benchmark_windows(benchmark, window)
    matches = _find_window_matches(docs, windows, broadcast_bytes)
    matched_windows = (
        matches.filter("phrase_id IS NOT NULL")
        .select(DOCUMENT_KEY_COLUMN, "phrase_id")
        .distinct()
    )
    matched_items = (
        join_small_table(
            matched_windows,
            windows.select("phrase_id", "item_id"),
            ["phrase_id"],
            "inner",
        )
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return skew_join(
        _merge_hit_spans(matches), matched_items, [DOCUMENT_KEY_COLUMN]
    ).select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        F.col("n_words").cast("long"),
        "spans",
        total(F.transform("spans", lambda span: span.end - span.start)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, preserving duplicates and all columns."""
    spans = _find_contaminated_spans(docs, benchmark, window, broadcast_bytes)
    return unwrap_rows(
        join_small_table(
            wrap_rows(docs, _document_key()),
            spans.select(DOCUMENT_KEY_COLUMN),
            [DOCUMENT_KEY_COLUMN],
            "left_anti",
        )
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and other content."""
    spans = _find_contaminated_spans(docs, benchmark, window, broadcast_bytes)
    rows = join_small_table(
        wrap_rows(docs, _document_key()), spans, [DOCUMENT_KEY_COLUMN]
    )
    text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
        _remove_spans(F.col("row.text"), F.col("spans"))
    )
    return unwrap_rows(rows.select(F.col("row").withField("text", text).alias("row")))


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    matches = _find_window_matches(
        docs, _build_benchmark_windows(benchmark, window), broadcast_bytes
    )
    return stored(_merge_hit_spans(matches.filter("phrase_id IS NOT NULL")))


def _document_key() -> Column:
    return make_struct(
        doc_id=document_id(), text_hash=F.xxhash64(text_or_empty())
    ).alias(DOCUMENT_KEY_COLUMN)


def _words() -> Column:
    """Split the text into normalized words.

    A single ``translate`` lowercases it and replaces separators with spaces, several times faster than a regex.
    """
    separators = "".join(
        filter(re.compile(f"[{SEPARATORS}]").match, map(chr, range(128)))
    )
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return F.array_remove(
        F.split(F.translate(text_or_empty(), from_chars, to_chars), " "), ""
    )


def _window_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(length)))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows with their ``words``, Bloom filter ``hash`` and ``phrase_id``."""
    if window < 1:
        raise ValueError("A window needs at least one word")

    def extract_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0)))
        return F.transform(
            starts, lambda start: _slice_array(words, start, F.lit(window))
        )

    return stored(
        benchmark.select(
            F.col("item_id").cast("string"),
            F.explode(bind_once(_words(), extract_windows)).alias("words"),
        )
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("hash", _window_hash(F.col("words"), F.lit(0), window))
        .withColumn("phrase_id", F.unhex(F.md5(F.array_join("words", " "))))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return each verified match's ``start`` and ``end``. Every document also keeps a row at word 0, matched or not."""
    phrases = stored(
        windows.select(
            F.array_join("words", " ").alias("phrase"), "phrase_id"
        ).distinct()
    )
    lengths = sorted(windows.agg(F.collect_set(F.size("words"))).first()[0]) or [1]
    slot = F.pmod(
        F.shiftright("hash", 12), F.lit(max(broadcast_bytes // SLOT_BYTES, 1))
    )
    bitmask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    bloom_filter = windows.groupBy(slot.alias("slot")).agg(
        F.bit_or(bitmask).alias("bits")
    )

    start = F.col("first") + F.col("offset")
    words = F.slice("block", F.col("offset") + 1, F.col("length"))
    probed = (
        _hash_document_windows(docs, lengths)
        .withColumn("slot", slot)
        .join(F.broadcast(bloom_filter), "slot", "left")
    )
    candidates = probed.filter(
        (start == 0) | (F.col("bits").bitwiseAND(bitmask) == bitmask)
    ).select(
        DOCUMENT_KEY_COLUMN,
        "n_words",
        start.alias("start"),
        (start + F.size(words)).alias("end"),
        F.array_join(words, " ").alias("phrase"),
    )
    return stored(
        join_small_table(candidates, phrases, ["phrase"])
        .filter("start = 0 OR phrase_id IS NOT NULL")
        .drop("phrase")
    )


def _hash_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return each window's ``hash`` and its ``offset`` within a ``block`` that starts at word index ``first``.

    Windows truncated by the end of the text are still n-grams of that text, so they can only duplicate a true match.
    """

    def split_into_blocks(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(BLOCK_WORDS)
        )
        block_length = F.lit(BLOCK_WORDS + max(lengths) - 1)
        return F.transform(
            starts,
            lambda start: make_struct(
                n_words=F.size(words),
                first=start,
                block=_slice_array(words, start, block_length),
            ),
        )

    last_offset = F.greatest(F.least(F.size("block"), F.lit(BLOCK_WORDS)) - 1, F.lit(0))
    hashes = (
        F.when(F.col("length") == n, _window_hash(F.col("block"), F.col("offset"), n))
        for n in lengths
    )
    return (
        docs.select(_document_key(), "text")
        .select(DOCUMENT_KEY_COLUMN, F.inline(bind_once(_words(), split_into_blocks)))
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .withColumn("hash", F.coalesce(*hashes))
    )


def _slice_array(items: Column, start: Column, length: Column) -> Column:
    """Return a zero-based slice. Avoids ``slice``, which copies the whole array per call in a higher-order function."""
    last = F.least(start + length, F.size(items)) - 1
    return F.when(
        start <= last, F.transform(F.sequence(start, last), lambda i: F.get(items, i))
    ).otherwise(F.array())


def _merge_hit_spans(found: DataFrame) -> DataFrame:
    """Return each document's ``n_words`` and ``spans``, merging overlapping and adjacent matches."""

    def indices_to_spans(positions: Column) -> Column:
        run_starts = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1),
        )
        run_ends = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1),
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda start, last: make_struct(start=start, end=last + 1),
        )

    hits = F.collect_set(
        F.when(F.col("phrase_id").isNotNull(), F.struct("start", "end"))
    )
    word_indices = F.array_distinct(
        F.flatten(F.transform(hits, lambda hit: F.sequence(hit.start, hit.end - 1)))
    )
    return found.groupBy(DOCUMENT_KEY_COLUMN, "n_words").agg(
        bind_once(F.sort_array(word_indices), indices_to_spans).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched(tokens: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(tokens))
        segments = F.zip_with(
            starts, ends, lambda start, end: _slice_array(tokens, start, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    leading_separators = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    return F.concat(
        leading_separators,
        bind_once(find_all(text, f"[^{SEPARATORS}]+[{SEPARATORS}]*"), concat_unmatched),
    )
