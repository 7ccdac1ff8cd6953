"""Align the tokens that two tokenizers, A and B, produce for the same texts, to transfer labels or logits between them.

Each text is prefixed with one space before tokenization. Token end offsets (in bytes) shared by both tokenizers split
the text into *groups*, and two tokens are *linked* if their byte ranges overlap. :func:`count_links` computes the
document frequency of each linked id pair in a corpus, and :func:`align_texts` returns each text's groups and scores its
links against those frequencies. Both recompute the alignment, which is cheaper than storing several bytes per token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.arrays import (
    to_list_array,
    get_bytes_and_offsets,
    split_buffer,
    iter_text_chunks,
    sizes_to_offsets,
    sum_segments,
)
from crawlsift.llm.columns import document_id, make_struct
from crawlsift.llm.diagonals import Links, align_ends
from crawlsift.llm.frames import PickleByValue, stored, unwrap_rows, wrap_rows
from crawlsift.llm.tokenizing import Tokenizer, Words, split_words, encodable_text
from crawlsift.operators.skew import skew_join

CHUNK_BYTES = 2 * 1024 * 1024
LANE_TOKENS = 128
# Limits on the number of id pairs a task buffers before flushing, and on the number that are broadcast.
PENDING_PAIRS, COMMON_PAIRS = 2_000_000, 2_000_000
# Delimiters that can follow a token id in serialized groups.
SEPARATORS = WITHIN_SIDE, BETWEEN_SIDES, BETWEEN_GROUPS, AT_END = ",", "|", ";", ""

_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_RARE_LINKS = "rare_links array<struct<pair: long, links: long>>"


class _TokenizedTexts(NamedTuple):
    """One tokenizer's flattened token ``ids`` for a batch of texts, with per-text offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray


class _AlignmentResult(NamedTuple):
    a: _TokenizedTexts
    b: _TokenizedTexts
    closing: Links
    inner: Links


@dataclass
class TokenizerPair:
    """The two tokenizers to align. An id pair is encoded as ``a_id * size of B's vocabulary + b_id``."""

    a: Tokenizer
    b: Tokenizer

    def align(self, texts: pa.Array) -> _AlignmentResult:
        """Tokenize and align texts. A text that either tokenizer cannot round-trip byte for byte gets no tokens."""
        words = split_words(texts, self.a, self.b)
        encoded = [
            tokenizer.encode_words(words.distinct) for tokenizer in (self.a, self.b)
        ]
        is_lossless = self.a.spells(encoded[0], words.distinct) & self.b.spells(
            encoded[1], words.distinct
        )
        if not is_lossless.all():
            sizes = np.diff(words.bounds)
            is_valid = sum_segments(~is_lossless[words.codes], words.bounds) == 0
            words = Words(
                words.distinct,
                words.codes[np.repeat(is_valid, sizes)],
                sizes_to_offsets(sizes * is_valid),
            )

        (ids_a, starts_a), (ids_b, starts_b) = map(words.token_ids, encoded)
        lanes = np.flatnonzero(np.diff(starts_a[:-1] // LANE_TOKENS, prepend=-1))
        links = align_ends(
            self.a.token_ends(ids_a),
            self.b.token_ends(ids_b),
            Links(starts_a[lanes], starts_b[lanes]),
        )
        return _AlignmentResult(
            _TokenizedTexts(ids_a, starts_a[words.bounds]),
            _TokenizedTexts(ids_b, starts_b[words.bounds]),
            *links,
        )

    def pairs_by_text(
        self, aligned: _AlignmentResult
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair, text index and link count of each distinct pair in each text, sorted by pair."""
        sizes = np.diff(aligned.a.bounds)
        bits = len(sizes).bit_length()
        keys_a = (
            aligned.a.ids.astype(np.int64) * len(self.b.spellings) << bits
        ) + np.repeat(range(len(sizes)), sizes)
        keys_b = aligned.b.ids.astype(np.int64) << bits
        keys = np.concatenate(
            [
                keys_a[links.a] + keys_b[links.b]
                for links in (aligned.closing, aligned.inner)
            ]
        )
        keys, link_counts = np.unique(keys, return_counts=True)
        return keys >> bits, keys & (2**bits - 1), link_counts

    def written_groups(self, aligned: _AlignmentResult) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a = aligned.a
        b = aligned.b
        closing = aligned.closing
        codes_a = a.ids * len(SEPARATORS)
        codes_b = b.ids * len(SEPARATORS)
        codes_a[closing.a] += SEPARATORS.index(BETWEEN_SIDES)
        codes_b[closing.b] += SEPARATORS.index(BETWEEN_GROUPS)
        last_tokens = b.bounds[b.bounds > 0] - 1
        codes_b[last_tokens] = b.ids[last_tokens] * len(SEPARATORS) + SEPARATORS.index(
            AT_END
        )

        side_sizes = np.diff(np.column_stack(closing), axis=0, prepend=-1).ravel()
        is_side_b = np.repeat(np.tile([False, True], len(closing.a)), side_sizes)
        codes = np.empty(len(is_side_b), np.uint32)
        codes[np.flatnonzero(~is_side_b)], codes[np.flatnonzero(is_side_b)] = (
            codes_a,
            codes_b,
        )
        data, offsets = get_bytes_and_offsets(self._written_ids.take(codes))
        return split_buffer(data, offsets[a.bounds + b.bounds]).cast(pa.string())

    @cached_property
    def _written_ids(self) -> pa.Array:
        token_ids = range(max(len(self.a.spellings), len(self.b.spellings)))
        return pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in SEPARATORS],
            pa.large_binary(),
        )


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``documents`` in which each ``pair`` of ``a_id`` and ``b_id`` is linked.

    ``is_best`` marks the most frequent pair for each A id, including ties. Every row counts as a document, duplicates
    included, and texts are handled as in :func:`align_texts`. Empty input yields no pairs. The result is materialized.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(PickleByValue(tokenizers))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        vocab_size_b = len(tokenizers_bc.value.b.spellings)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            pairs, _, _ = tokenizers_bc.value.pairs_by_text(
                tokenizers_bc.value.align(chunk["text"])
            )
            pending.append(
                pa.table(list(_run_length_encode(pairs)), ["pair", "documents"])
            )
            if sum(map(len, pending)) > PENDING_PAIRS:
                yield from _flush_pair_counts(pending, vocab_size_b)
        yield from _flush_pair_counts(pending, vocab_size_b)

    partial_counts = docs.select(encodable_text(" ")).mapInArrow(
        count_pairs, "pair long, a_id int, b_id int, documents long"
    )
    pair_counts = partial_counts.groupBy("pair", "a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return stored(
        pair_counts.withColumn("is_best", F.col("documents") == max_documents)
    )


def align_texts(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    link_counts: DataFrame,
    keep: Column | str = "groups",
) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and ``groups``.

    Groups are serialized as ``a1,a2|b1;a3|b2,b3``; see :func:`parse_group_ids`. They are several times as long as the
    text, so ``keep`` accepts an expression over them to return instead. Links are scored against ``link_counts`` from
    :func:`count_links`: ``n_best`` counts links whose pair is marked ``is_best``, and ``count_sum`` sums the document
    frequencies of all links. Unknown pairs contribute 0.

    Texts are never truncated. A text that is null or empty, or that either tokenizer cannot round-trip byte for byte,
    has no tokens: its counts are 0 and its groups are empty. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored, and empty input yields an empty result.
    """
    # Broadcast the most common pairs for a map-side lookup. The rest contain no hot keys and are joined.
    cutoff = _find_common_pair_cutoff(link_counts)
    common_pairs = (
        link_counts.filter(F.col("documents") > cutoff)
        .select("pair", "documents", "is_best")
        .toArrow()
    )
    sc = docs.sparkSession.sparkContext
    tokenizers_bc = sc.broadcast(PickleByValue(tokenizers))
    common_pairs_bc = sc.broadcast(list(map(np.array, common_pairs.sort_by("pair"))))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_alignment_batch(chunk, tokenizers_bc.value, *common_pairs_bc.value)
            for chunk in iter_text_chunks(batches, CHUNK_BYTES)
        )

    schema = ", ".join(
        [
            *(f"{name} long" for name in ("doc_id", *_COUNTS)),
            "groups string",
            _RARE_LINKS,
        ]
    )
    aligned = docs.select(document_id(), encodable_text(" ")).mapInArrow(
        align_batches, schema
    )
    aligned = aligned.select("doc_id", *_COUNTS, keep, "rare_links")
    if cutoff:
        return _add_rare_link_counts(
            aligned, link_counts.filter(F.col("documents") <= cutoff)
        )
    return aligned.drop("rare_links")


def parse_group_ids(groups: Column | str = "groups") -> Column:
    """Parse serialized groups into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, BETWEEN_SIDES, side), WITHIN_SIDE)
            for side in (1, -1)
        )
        return make_struct(a=a.cast("array<int>"), b=b.cast("array<int>"))

    return F.transform(F.array_remove(F.split(groups, BETWEEN_GROUPS), ""), parse_group)


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _flush_pair_counts(
    pending: list[pa.Table], vocab_size_b: int
) -> Iterator[pa.RecordBatch]:
    """Sum the buffered counts by pair, clear the buffer, and yield the totals as one batch."""
    if pending:
        totals = (
            pa.concat_tables(pending)
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        pending.clear()
        pairs = np.array(totals["pair"])
        documents = np.array(totals["documents_sum"])
        a_ids, b_ids = (ids.astype(np.int32) for ids in np.divmod(pairs, vocab_size_b))
        yield pa.record_batch(
            {"pair": pairs, "a_id": a_ids, "b_id": b_ids, "documents": documents}
        )


def _find_common_pair_cutoff(link_counts: DataFrame) -> int:
    """Return the smallest document frequency in 0, 1, 2, 4, ... that at most ``COMMON_PAIRS`` pairs exceed."""
    n_pairs = 0
    for exponent, count in sorted(
        link_counts.groupBy(F.ceil(F.log2("documents"))).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + count) > COMMON_PAIRS:
            return 2**exponent
    return 0


def _build_alignment_batch(
    chunk: pa.RecordBatch,
    tokenizers: TokenizerPair,
    common_pairs: np.ndarray,
    documents: np.ndarray,
    is_best: np.ndarray,
) -> pa.RecordBatch:
    """Align and score a chunk of texts. Links not in ``common_pairs`` are returned unscored in ``rare_links``."""
    aligned = tokenizers.align(chunk["text"])
    pairs, text_indices, link_counts = tokenizers.pairs_by_text(aligned)
    distinct_pairs, run_lengths = _run_length_encode(pairs)
    positions = np.searchsorted(common_pairs, distinct_pairs)
    is_common = np.repeat(
        np.searchsorted(common_pairs, distinct_pairs, "right") > positions, run_lengths
    )
    positions = np.repeat(positions, run_lengths)[is_common]
    rare_indices = np.flatnonzero(~is_common)[
        np.argsort(text_indices[~is_common], kind="stable")
    ]

    def sum_by_text(texts: np.ndarray, values: np.ndarray | int) -> np.ndarray:
        sums = np.zeros(len(chunk), np.int64)
        np.add.at(sums, texts, values)
        return sums

    rare_links = pa.StructArray.from_arrays(
        [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
    )
    columns = {
        "doc_id": chunk["doc_id"],
        "n_a": np.diff(aligned.a.bounds),
        "n_b": np.diff(aligned.b.bounds),
        "n_groups": np.diff(np.searchsorted(aligned.closing.a, aligned.a.bounds)),
        "n_links": sum_by_text(text_indices, link_counts),
        "n_best": sum_by_text(
            text_indices[is_common], link_counts[is_common] * is_best[positions]
        ),
        "count_sum": sum_by_text(
            text_indices[is_common], link_counts[is_common] * documents[positions]
        ),
        "groups": tokenizers.written_groups(aligned),
        "rare_links": to_list_array(
            rare_links, sum_by_text(text_indices[rare_indices], 1)
        ),
    }
    return pa.record_batch(columns)


def _add_rare_link_counts(aligned: DataFrame, rare_pairs: DataFrame) -> DataFrame:
    """Add the contribution of each row's ``rare_links`` to its ``n_best`` and ``count_sum``."""
    rows = stored(wrap_rows(aligned, F.monotonically_increasing_id().alias("row_id")))
    matched_links = skew_join(
        rows.select("row_id", F.inline("row.rare_links")), rare_pairs, ["pair"], "inner"
    )
    rare_totals = matched_links.groupBy("row_id").agg(
        F.expr("sum(if(is_best, links, 0)) AS n_best"),
        F.expr("sum(links * documents) AS count_sum"),
    )
    row = F.col("row").dropFields("rare_links")
    for name in ("n_best", "count_sum"):
        row = row.withField(name, F.col("row")[name] + F.zeroifnull(name))
    return unwrap_rows(
        rows.join(rare_totals, "row_id", "left").select(row.alias("row"))
    )
