"""Packing must preserve every document and produce a near-optimal number of sequences."""

import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlsift.llm import queries
from crawlsift.llm.packing import pack_documents, assign_to_sequences
from crawlsift.llm.packing_plan import fit_patterns, plan_packing
from crawlsift.llm.tokenizing import JsonTokenizer, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def plain_pieces(vocabulary):
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(vocabulary))

    def split_into_pieces(text, capacity):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = range(len(ids), 0, -capacity)[::-1]
        return [
            (start, struct.pack(f"<{end - start}I", *ids[start:end]))
            for start, end in zip([0, *ends], ends)
        ]

    return split_into_pieces


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def run_packing_plan(lengths, capacity):
    runs = plan_packing(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    ranks = sorted(
        (run.length, rank)
        for run in runs
        for rank in range(run.first_rank, run.end_rank)
    )
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = [
        (
            run.first_sequence + i // run.copies,
            run.offset + i % run.copies * run.length,
            run.length,
        )
        for run in runs
        for i in range(run.end_rank - run.first_rank)
    ]
    return validate_and_count_sequences(placements, capacity), runs


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=80), st.just(capacity)
        )
    )
)
def test_plan_assigns_each_piece_exactly_once(case):
    run_packing_plan(*case)


def test_pattern_fit_is_globally_optimal():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 500, 24))
    patterns, repeats = fit_patterns(histogram)
    assert (patterns.sum(axis=1) == 24).all() and (repeats > 0).all()
    gains = np.arange(25) ** 2 * (
        histogram - np.bincount(patterns.ravel(), np.repeat(repeats, 3), 25)
    )
    all_patterns = np.array(
        [
            pattern
            for pattern in combinations_with_replacement(range(25), 3)
            if sum(pattern) == 24
        ]
    )
    # At the optimum, neither increasing any pattern's count nor decreasing a selected pattern's count reduces the error.
    tolerance = 24**2 / 3
    assert (
        gains[all_patterns].sum(axis=1).max() < tolerance
        and np.abs(gains[patterns].sum(axis=1)).max() < tolerance
    )


def test_patterns_find_perfect_packing_missed_by_best_fit():
    lengths = [51, 26, 23] * 600 + [40, 33, 27] * 300
    num_sequences, runs = run_packing_plan(lengths, 100)
    assert num_sequences == 900 < best_fit_decreasing(lengths, 100) and all(
        run.by_pattern for run in runs
    )


def test_trillion_piece_plan_is_compact_efficient_and_mostly_pattern_based():
    lengths = np.arange(2049)
    histogram = (1e9 * np.exp(-lengths / 1500) * (lengths > 0)).astype(np.int64)
    runs = plan_packing(histogram)
    token_counts = Counter()
    for run in runs:
        token_counts[run.by_pattern] += (run.end_rank - run.first_rank) * run.length
    num_sequences = max(
        run.first_sequence + (run.end_rank - run.first_rank) // run.copies
        for run in runs
    )
    assert (
        len(runs) < 40_000
        and token_counts.total() == histogram @ lengths > 0.9995 * 2048 * num_sequences
    )
    assert token_counts[True] > 0.95 * token_counts.total()


def test_packing_preserves_all_documents(spark, vocabulary, plain_pieces):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 5000),
                "a" + " a" * 62,
                "a" + " a" * 63,
                "x <|endoftext|> y",
            ]
        )
    ]
    rows += [
        (None, "no id"),
        *[(50, "the same row")] * 40,
        *((n, generate_text(n, n % 30)) for n in range(100, 200)),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("length", "ids", "offset")}
    )
    sequences = pack_documents(docs_df, JsonTokenizer(vocabulary), 64).collect()

    pieces = [(row, piece) for row in sequences for piece in row.pieces]
    validate_and_count_sequences(
        [(row.sequence_id, piece.offset, piece.length) for row, piece in pieces], 64
    )
    assert all(len(row.ids) == 4 * row.length for row in sequences)
    actual = [
        (p.doc_id, p.piece, bytes(row.ids[4 * p.offset : 4 * (p.offset + p.length)]))
        for row, p in pieces
    ]
    expected = [
        (doc_id, i, ids)
        for doc_id, text in rows
        for i, (_, ids) in enumerate(plain_pieces(text, 64))
    ]
    assert Counter(actual) == Counter(expected)


def test_sample_manifest_matches_reference_split_and_best_fit_efficiency(
    spark, sample_dir, plain_pieces
):
    rows = queries.packing_manifest(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (doc["doc_id"], i, start, len(ids) // 4, zlib.crc32(ids))
        for doc in read_sample_rows(sample_dir, "documents")
        for i, (start, ids) in enumerate(plain_pieces(doc["text"], 2048))
    )
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert num_sequences <= 1.002 * best_fit_decreasing(
        [row.length for row in rows], 2048
    )


def test_skewed_lengths_are_ranked_without_hash_partitioning(spark, monkeypatch):
    monkeypatch.setattr("crawlsift.llm.frames.ONE_TASK_BYTES", 0)
    pieces_df = spark.range(0, 9000, numPartitions=7).selectExpr(
        "id AS rank", "if(id % 3 = 0, 4, 3) AS length", "1 AS row"
    )
    assigned_df = assign_to_sequences(pieces_df, 10)
    assert assigned_df.columns == [
        "rank",
        "length",
        "row",
        "sequence_id",
        "offset",
        "by_pattern",
    ]
    assert (
        validate_and_count_sequences(
            map(tuple, assigned_df.select("sequence_id", "offset", "length").collect()),
            10,
        )
        == 3000
    )
    assert "hashpartitioning" not in get_executed_plan(assigned_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        assign_to_sequences(
            spark.range(1).select(F.lit(length).cast("int").alias("length")), 10
        )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack_documents(
            create_documents_df(spark, []), JsonTokenizer(vocabulary)
        ).collect()
        == []
    )
