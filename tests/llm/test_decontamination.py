"""Tests for benchmark decontamination. The benchmark items defined in this file are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crawlsift.llm import decontamination
from crawlsift.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from crawlsift.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def build_reference_matcher(items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))

    def find_matches(text):
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))

    return find_matches


@pytest.mark.parametrize("broadcast_bytes", [10**6, 1])
def test_hits_match_reference_for_any_broadcast_limit(spark, broadcast_bytes):
    rng = random.Random(1)
    passage = generate_text("item", 40)
    items = [
        (2, passage),
        (10, passage[:100]),
        (3, "Short, ITEM!"),
        (4, "été"),
        (None, "no name"),
    ]
    items += [items[0], (5, None), (6, "?!"), (7, "la " * 12)]
    texts = [
        f"{generate_text(n, n)} {passage.upper()[: rng.randrange(40, 240)]}; x"
        for n in range(235, 262)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "short_item",
        "short",
        "ÉTÉ",
        "no name",
        "la " * 3000,
        f"{generate_text(1, 60_000)} {passage}",
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (0, texts[0])]).withColumns(
        {"hash": F.lit(1), "spans": F.lit(1)}
    )

    actual = collect_by_id(
        find_contamination(
            docs,
            spark.createDataFrame(items, ITEM_SCHEMA),
            broadcast_bytes=broadcast_bytes,
        )
    )
    matcher = build_reference_matcher(items)
    for i, text in enumerate(texts):
        hits = [pos for span in actual[i].spans for pos in range(*span)]
        assert (actual[i].n_words, hits, actual[i].item_ids) == matcher(
            text
        ) and actual[i].n_hit == len(hits)


def test_scans_documents_once_when_benchmark_exceeds_broadcast_limit(
    spark, monkeypatch
):
    plans = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: plans.append(get_executed_plan(df)) or original_stored(df),
    )
    monkeypatch.setattr("crawlsift.operators.skew.BROADCAST_BYTES", 0)
    text_expr = "array_join(sequence(100 * id, 100 * id + {}), ' ') AS text"
    benchmark = spark.range(600).selectExpr("id AS item_id", text_expr.format(99))
    docs = spark.range(595, 605).selectExpr("id AS doc_id", text_expr.format(11))
    actual = collect_by_id(find_contamination(docs, benchmark, broadcast_bytes=20_000))
    assert {key: row.n_hit for key, row in actual.items()} == {
        key: 12 * (key < 600) for key in range(595, 605)
    }
    assert "".join(plans).count("Range (595, 605") == 1


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = spark.createDataFrame([(1, "red green blue")], ITEM_SCHEMA)
    clean = [(1, "red green"), (1, "red green"), (None, None), (2, "")]
    contaminated = [
        (1, "  Keep THIS: Red, green-BLUE! And this. red green blue"),
        (None, "red green blue"),
    ]
    docs = create_documents_df(spark, clean + contaminated).withColumn(
        "document", F.lit("x")
    )

    filtered_df = drop_contaminated(docs, benchmark)
    redacted_df = remove_contaminated_spans(docs, benchmark)
    assert filtered_df.dtypes == redacted_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean)
    assert Counter(row[:2] for row in redacted_df.collect()) == Counter(
        [*clean, (1, "  Keep THIS: And this. "), (None, "")]
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(None, "two words")]),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert [tuple(row) for row in result_df.collect()] == [(None, 2, [], 0, [])]
    assert (
        find_contamination(
            create_documents_df(spark, []),
            spark.createDataFrame([(1, "a")], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_sample_data_overlap_matches_reference(spark, sample_dir):
    matcher = build_reference_matcher(
        row.values() for row in read_sample_rows(sample_dir, "benchmark")
    )
    overlap = collect_by_id(benchmark_overlap(spark, sample_dir))
    assert any(row.contaminated for row in overlap.values())
    for document in read_sample_rows(sample_dir, "documents"):
        n_words, hits, item_ids = matcher(document["text"])
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert overlap[document["doc_id"]][1:] == (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits),
        )


def test_word_delimiters_are_exactly_the_non_alphanumeric_ascii_characters(spark):
    code_points = [*range(0x180), 0x212A, 0x1F600]
    docs = create_documents_df(
        spark,
        [
            (code, f"{chr(code)}Left{chr(code) * 2}RIGHT{chr(code)}")
            for code in code_points
        ],
    )
    actual = collect_by_id(
        find_contamination(
            docs,
            spark.createDataFrame([(1, "left right")], "item_id long, text string"),
        )
    )
    expected = {
        code: (2, 2) if code < 128 and not chr(code).isalnum() else (1, 0)
        for code in code_points
    }
    assert {code: (row.n_words, row.n_hit) for code, row in actual.items()} == expected
