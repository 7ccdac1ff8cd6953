"""Test the source audit against a reference implementation that compares every pair of groups on every term."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crawlsift.llm import divergence, queries
from crawlsift.llm.divergence import AuditConfig, audit_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)


def reference_audit(rows, min_documents=10):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        overall = smoothed_probabilities(sum(sources.values(), Counter()), vocab)
        source_probs = {
            source: smoothed_probabilities(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in source_probs.items():
            pairs = {
                other: sum(divergence_contribution(p[t], q[t]) for t in vocab)
                for other, q in source_probs.items()
                if other != source
            }
            terms = {
                t: divergence_contribution(p[t], overall[t])
                for t in vocab
                if sources[source][t] and p[t] > overall[t]
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, 10)):
                items = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                    :limit
                ]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(items, 1)
                )


def smoothed_probabilities(term_counts, vocab):
    total = sum(term_counts[term] for term in vocab) + 2 * len(vocab)
    return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}


def divergence_contribution(p, q):
    return (p - q) ** 2 // (p + q)


def make_edge_case_rows():
    rows = [
        (
            n,
            generate_text(n, 40, 30 + 5 * (n % 7)),
            "en",
            f"source {n % 7}" if n % 3 else "hot",
        )
        for n in range(90)
    ]
    rows += [
        (None, text, None, source)
        for text in EDGE_CASE_TEXTS
        for source in (None, "", "é", "z", "😀", "￮")
    ] * 2
    rows += [
        (1, "Twin_twin's 4TWIN", "en", source) for source in ("twin a", "twin b")
    ] * 6
    rows += [
        (2, "123 ...", "en", "no terms"),
        (3, generate_text(0, 60_000, 90), "en", "long"),
        (4, "alone " * 20, "fr", "only"),
    ]
    return rows + [(5, "too rare", "de", "one"), (6, None, "de", "two")]


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(),
        AuditConfig(block_groups=3, block_terms=7),
        AuditConfig(block_groups=1, block_terms=40),
    ],
)
def test_edge_cases_match_reference_for_any_block_size(spark, audit):
    docs = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {name: F.lit("clash") for name in ("term", "count", "rank")}
    )
    actual = sorted(map(tuple, audit_sources(docs, audit).collect()))
    assert actual == sorted(reference_audit(make_edge_case_rows()))
    assert ("de", "one", "pair", "two", 0, 1) in actual


def test_pair_totals_are_independent_of_row_order_within_cells(spark, monkeypatch):
    original_compare = divergence._compare_in_cell

    def compare_reordered(cell):
        return original_compare(
            cell.sort_by(
                [
                    (
                        "source",
                        (
                            "descending"
                            if cell["term_block"][0].as_py() % 2
                            else "ascending"
                        ),
                    )
                ]
            )
        )

    monkeypatch.setattr(divergence, "_compare_in_cell", compare_reordered)
    result_df = audit_sources(
        create_documents_df(spark, make_edge_case_rows()), AuditConfig(block_terms=20)
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        reference_audit(make_edge_case_rows())
    )


def test_sample_data_matches_reference(spark, sample_dir):
    rows = [
        (None, row["text"], row["lang"], row["source"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    result_df = queries.source_divergences(spark, sample_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(reference_audit(rows))
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]


def test_plan_limits_top_terms_before_shuffle_and_has_no_cross_join(spark, monkeypatch):
    monkeypatch.setattr("crawlsift.llm.frames.ONE_TASK_BYTES", 0)
    plan = get_executed_plan(
        audit_sources(create_documents_df(spark, make_edge_case_rows()))
    )
    assert re.search("WindowGroupLimit.*Partial", plan) and not re.search(
        "Cartesian|NestedLoop", plan
    )


def test_probabilities_stay_exact_for_trillions_of_tokens(spark):
    count = 7 * 10**12 - 2
    tokens = 21 * 10**12 - 2 * 10**6 + 1
    vocab_size = 10**6
    df = spark.createDataFrame(
        [(count, tokens, vocab_size)], "count long, tokens long, vocabulary long"
    )
    assert (
        df.select(
            divergence._smoothed_probability("count", "tokens", AuditConfig())
        ).first()[0]
        == 333_333_334
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_documents_df(spark, [])).collect() == []
