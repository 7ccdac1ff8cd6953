"""Measure term distribution divergence between the sources of each language, and find their most distinctive terms.

A *group* is a (language, source) pair. Its smoothed term probabilities are integers in parts per billion. The
divergence of two groups is their triangular discrimination: the sum over all terms of (p - q)^2 / (p + q), each rounded
down. Only integer arithmetic is used, so results do not depend on partitioning.

The all-pairs comparison (group x group x term) is block-partitioned into cells. Each cell receives a replica of the two
probability blocks it needs, and the cells' partial sums are then aggregated across term blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.arrays import (
    get_bytes_and_offsets,
    split_buffer,
    iter_text_chunks,
    split_words,
)
from crawlsift.llm.columns import text_or_empty
from crawlsift.llm.frames import stored
from crawlsift.operators.skew import join_small_table

GROUP_KEY = ["lang", "source"]
PROBABILITY_SCALE = 1_000_000_000
# Lookup table that preserves ASCII letters and non-ASCII bytes and maps every other byte to a space.
_TERM_BYTES = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary contains the terms that occur in at least ``min_documents`` of its documents.
    ``pseudo_count`` is added to every count for smoothing.

    Each cell covers ``block_groups`` x ``block_groups`` groups and about ``block_terms`` terms. The block sizes bound
    task memory and never affect results; larger group blocks mean less replication.
    """

    min_documents: int = 10
    pseudo_count: int = 2
    top_terms: int = 10
    block_groups: int = 16
    block_terms: int = 16_384

    def __post_init__(self) -> None:
        if min(self.pseudo_count, self.block_groups, self.block_terms) < 1:
            raise ValueError("The pseudo-count and both block sizes must be at least 1")


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compute pairwise source divergences and each source's most overrepresented terms.

    Returns the columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows with part ``pair`` hold a
    group's divergence from every other source of its language. Rows with part ``term`` hold its ``top_terms``
    overrepresented terms relative to the whole language, with their contribution to the divergence between the two.
    Ranks start at 1 in descending order of value, with ties broken by the byte order of the item.

    Terms are runs of letters and non-ASCII characters, with ASCII letters lowercased. Texts are never truncated. A null
    text, language or source is treated as an empty string. Groups without terms are compared like any other, and all
    divergences are 0 for a language with an empty vocabulary. Duplicate rows are each counted, other columns are
    ignored, and empty input produces no rows.
    """
    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in (*GROUP_KEY, "text"))
    )
    counts = stored(_count_frequent_terms(texts, config))
    groups = stored(_compute_group_stats(texts, counts, config))
    terms = join_small_table(counts, groups, GROUP_KEY, "inner").withColumn(
        "p", _smoothed_probability("count", "tokens", config)
    )

    overrepresented = terms.withColumn(
        "q", _smoothed_probability("lang_count", "lang_tokens", config)
    ).filter("p > q")
    contributions = overrepresented.selectExpr(
        *GROUP_KEY, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    # Spark pushes the rank limit below the shuffle, so a group's full term list is never shuffled to a single task.
    top_terms = _rank_items(contributions, "term").filter(
        F.col("rank") <= config.top_terms
    )
    return _rank_items(_compute_pairwise_divergences(terms, groups), "pair").union(
        top_terms
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's term frequency (``count``) and document frequency (``documents``) by group and term."""
    for chunk in iter_text_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        words, doc_indices = split_words(
            split_buffer(_TERM_BYTES[data], offsets).view(pa.large_string())
        )
        terms = words.dictionary_encode()
        lang_ids, source_ids = (
            chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in GROUP_KEY
        )
        _, group_first_rows, doc_group_ids = np.unique(
            lang_ids * len(chunk) + source_ids, return_index=True, return_inverse=True
        )

        term_group_keys = (
            terms.indices.to_numpy().astype(np.int64) * len(group_first_rows)
            + doc_group_ids[doc_indices]
        )
        term_doc_keys, occurrences = np.unique(
            term_group_keys * len(chunk) + doc_indices, return_counts=True
        )
        term_group_keys = term_doc_keys // len(chunk)
        run_starts = np.flatnonzero(np.diff(term_group_keys, prepend=-1))
        term_ids, group_ids = np.divmod(
            term_group_keys[run_starts], len(group_first_rows)
        )
        columns = {
            name: chunk[name].take(group_first_rows[group_ids]) for name in GROUP_KEY
        } | {
            "term": terms.dictionary.cast(pa.string()).take(term_ids),
            "count": np.add.reduceat(occurrences, run_starts),
            "documents": np.diff(run_starts, append=len(term_group_keys)),
        }
        yield pa.record_batch(columns)


def _count_frequent_terms(texts: DataFrame, config: AuditConfig) -> DataFrame:
    """Count the terms that meet ``min_documents`` by group, adding each term's ``lang_count`` and ``term_id``.

    ``is_first`` is true for exactly one row per language and term.
    """
    partial_counts = texts.mapInArrow(
        _count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    counts = partial_counts.groupBy(*GROUP_KEY, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )
    # After aggregation each window has at most one row per source, so common terms do not cause skew.
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "term_id": F.min("row_id").over(term_window),
    }
    counts = counts.withColumn("row_id", F.monotonically_increasing_id()).withColumns(
        totals
    )
    frequent_terms = counts.filter(F.col("documents") >= config.min_documents)
    return frequent_terms.selectExpr(
        *GROUP_KEY,
        "term",
        "term_id",
        "count",
        "lang_count",
        "row_id = term_id AS is_first",
    )


def _compute_group_stats(
    texts: DataFrame, counts: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute each group's totals, unseen-term probability (``floor``) and block assignment."""
    rows = counts.select(*GROUP_KEY, "count", "is_first").unionByName(
        texts.select(*GROUP_KEY), allowMissingColumns=True
    )
    totals = rows.groupBy(*GROUP_KEY).agg(
        F.zeroifnull(F.sum("count")).alias("tokens"),
        F.count_if("is_first").alias("terms"),
    )
    lang_window = Window.partitionBy("lang")
    groups = totals.select(
        *GROUP_KEY,
        "tokens",
        F.sum("tokens").over(lang_window).alias("lang_tokens"),
        F.sum("terms").over(lang_window).alias("vocabulary"),
        F.ceil(
            F.row_number().over(lang_window.orderBy("source")) / config.block_groups
        ).alias("group_block"),
        F.ceil(F.count("*").over(lang_window) / config.block_groups).alias(
            "group_blocks"
        ),
    )
    term_blocks = F.floor(F.col("vocabulary") / config.block_terms) + 1
    return groups.withColumns(
        {
            "floor": _smoothed_probability("0", "tokens", config),
            "term_blocks": term_blocks,
        }
    )


def _smoothed_probability(count: str, total_tokens: str, config: AuditConfig) -> Column:
    """Return the smoothed probability in parts per billion (at least 1), using a decimal to avoid 64-bit overflow."""
    numerator = (
        f"CAST({count} + {config.pseudo_count} AS DECIMAL(20)) * {PROBABILITY_SCALE}"
    )
    return F.expr(
        f"1 + {numerator} DIV greatest({total_tokens} + {config.pseudo_count} * vocabulary, 1)"
    )


def _compute_pairwise_divergences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the divergence (``value``) between each group and every other source (``item``) of its language.

    Divergence is symmetric, so each pair is computed once and emitted in both directions.
    """
    term_block = F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")
    term_vectors = terms.groupBy(*GROUP_KEY, term_block).agg(
        F.collect_list(F.struct("term_id", "p")).alias("terms")
    )
    # Every group needs a row in every term block, even if it has none of that block's terms.
    group_term_blocks = groups.withColumn(
        "term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))
    )
    replicated = group_term_blocks.join(
        term_vectors, [*GROUP_KEY, "term_block"], "left"
    ).select(
        *GROUP_KEY,
        *("floor", "vocabulary", "terms", "term_block", "group_block"),
        F.explode(F.sequence(F.lit(1), "group_blocks")).alias("partner"),
    )
    block_pair = {
        "low": F.least("group_block", "partner"),
        "high": F.greatest("group_block", "partner"),
    }
    cells = replicated.withColumns(block_pair).groupBy(
        "lang", "low", "high", "term_block"
    )
    partial_sums = cells.applyInArrow(
        _compare_in_cell, "lang string, source string, item string, value long"
    )
    divergences = partial_sums.groupBy(*GROUP_KEY, "item").agg(
        F.sum("value").alias("value")
    )
    return divergences.selectExpr(
        "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
    )


def _compare_in_cell(cell: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the divergence of each pair of groups from two group blocks.

    Term block 0 adds a baseline that treats every vocabulary term as unseen in both groups. Each block then corrects
    the baseline for the terms present in its cell, so unseen terms do not need to be shuffled.
    """
    # Row order is nondeterministic, and partial sums only share a key if every cell orders a pair's sources the same way.
    cell = cell.sort_by("source")
    term_ids, probabilities = cell["terms"].combine_chunks().flatten().flatten()
    encoded_terms = term_ids.dictionary_encode()
    unseen_probs = np.array(cell["floor"])
    group_blocks = np.array(cell["group_block"])
    matrix = np.repeat(unseen_probs[:, None], len(encoded_terms.dictionary), axis=1)
    matrix[
        np.array(pc.list_parent_indices(cell["terms"])), np.array(encoded_terms.indices)
    ] = probabilities

    [metadata] = (
        cell.select(["low", "high", "term_block", "vocabulary"]).slice(0, 1).to_pylist()
    )
    baseline_weight = (
        metadata["vocabulary"] * (metadata["term_block"] == 0) - matrix.shape[1]
    )
    is_pair = np.outer(
        group_blocks == metadata["low"], group_blocks == metadata["high"]
    )
    left, right = np.nonzero(
        np.triu(is_pair, 1) if metadata["low"] == metadata["high"] else is_pair
    )
    sums = np.array(
        [
            _triangular_discrimination(matrix[i], matrix[j]).sum()
            for i, j in zip(left, right)
        ],
        np.int64,
    )
    values = sums + baseline_weight * _triangular_discrimination(
        unseen_probs[left], unseen_probs[right]
    )
    key_columns = {name: cell[name].take(left) for name in GROUP_KEY}
    return pa.table(key_columns | {"item": cell["source"].take(right), "value": values})


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
