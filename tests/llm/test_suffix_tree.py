import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlsift.llm import arrays, suffix_tree
from crawlsift.llm.queries import suffix_tree_scores
from crawlsift.llm.suffix_tree import (
    TreeSettings,
    fit_and_score,
    fit_suffix_tree,
    score_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    read_sample_rows,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), " end"]


def compute_root_counts(texts):
    counts = Counter(token for text in texts for token in tokenize(text))
    return counts, counts.total() + 0.1 * (len(counts) + 1)


def build_reference_scorer(texts, settings):
    """Fit a pure-Python reference suffix tree model and return its scoring function."""
    counts, denominator = compute_root_counts(texts)
    root = {
        word: (n + 0.1) / denominator
        for word, n in counts.items()
        if n >= settings.min_count or word == " end"
    }
    root[" rare"] = 1 - sum(root.values())

    def get_transitions(text):
        symbols = [
            " start",
            *(token if token in root else " rare" for token in tokenize(text)),
        ]
        return [
            (tuple(symbols[max(i - settings.max_depth, 0) : i]), symbols[i])
            for i in range(1, len(symbols))
        ]

    transition_counts = defaultdict(Counter)
    for text in texts:
        for history, symbol in get_transitions(text):
            for start in range(len(history)):
                transition_counts[history[start:]][symbol] += 1

    @cache
    def estimate_distribution(context):
        if not context:
            return root, False
        parent = estimate_distribution(context[1:])[0]
        context_count = transition_counts[context].total()
        weight = settings.prior_weight
        frequent = {
            symbol: n
            for symbol, n in transition_counts[context].items()
            if n >= settings.min_count
        }
        residual = context_count - sum(frequent.values()), 1 - sum(
            parent[symbol] for symbol in frequent
        )
        cells = [residual, *((n, parent[symbol]) for symbol, n in frequent.items())]
        g_statistic = 2 * sum(
            n * math.log(n / context_count / p) for n, p in cells if n
        )
        adjusted_counts = {
            symbol: frequent.get(symbol, residual[0] * p / residual[1])
            for symbol, p in parent.items()
        }
        smoothed = {
            symbol: (adjusted_counts[symbol] + weight * p) / (context_count + weight)
            for symbol, p in parent.items()
        }
        assert sum(smoothed.values()) == pytest.approx(1)
        return smoothed, bool(frequent) and g_statistic > len(frequent) * math.log(
            counts.total()
        )

    tree = {
        context[start:]
        for context in list(transition_counts)
        if estimate_distribution(context)[1]
        for start in range(len(context))
    }

    def score(text):
        log_prob = 0
        for (history, symbol), token in zip(get_transitions(text), tokenize(text)):
            state = next(
                (
                    history[start:]
                    for start in range(len(history))
                    if history[start:] in tree
                ),
                (),
            )
            log_prob += math.log10(
                estimate_distribution(state)[0][symbol]
                * (counts[token] + 0.1)
                / denominator
                / root[symbol]
            )
        return log_prob

    return score


def generate_patterned_text(rng):
    """Generate text in which "a b" is followed by "c" and "d b" by "e"; phrases are sampled independently."""
    phrases = ["a b c", "d b e", "X", "y", "z", f"rare{rng.randrange(500)}"]
    return " ".join(rng.choices(phrases, [3, 3, 5, 5, 5, 1], k=30))


def test_scores_match_reference_and_beat_unigram_baseline_on_unseen_text(spark):
    rng, settings = random.Random(1), TreeSettings()
    train_texts = [
        generate_patterned_text(rng) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    test_texts = (
        [generate_patterned_text(rng) for _ in range(20)]
        + EDGE_CASE_TEXTS
        + ["a b e unseen", "a b c " * 20_000]
    )
    tree = fit_suffix_tree(
        create_documents_df(spark, [(None, text) for text in train_texts]), settings
    )
    scored = collect_by_id(
        score_texts(
            create_documents_df(spark, enumerate(test_texts)).withColumn(
                "score", F.lit("x")
            ),
            tree,
        )
    )

    reference_scorer = build_reference_scorer(train_texts, settings)
    assert [scored[i].score for i in range(len(test_texts))] == pytest.approx(
        [reference_scorer(text) for text in test_texts]
    )
    assert sum(scored[i].score for i in range(20)) > 0.7 * sum(
        scored[i].base_score for i in range(20)
    )
    assert scored[len(test_texts) - 1].mean_depth > 1


def test_retains_rare_phrase_contexts_in_large_corpus(spark):
    phrase = f"quartz {'w' * 60} zephyr"
    text_col = F.when(F.col("id") < 5, phrase).otherwise(F.repeat(F.lit("a "), 1000))
    tree = fit_suffix_tree(spark.range(6000).select(text_col.alias("text")))
    scored = score_texts(create_documents_df(spark, [(1, phrase)]), tree).first()
    assert tree.train_tokens > 5_000_000
    assert scored.mean_depth >= 1 and scored.score > -4 and scored.base_score < -20


def test_join_and_broadcast_lookups_produce_same_scores(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "HEAD_ROWS", 4)
    monkeypatch.setattr(suffix_tree, "SIEVE_BLOCKS", 2)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SEARCH", 300)
    monkeypatch.setattr("crawlsift.llm.frames.ONE_TASK_BYTES", 0)
    plans, original_stored = [], suffix_tree.stored
    monkeypatch.setattr(
        suffix_tree,
        "stored",
        lambda df: plans.append(get_executed_plan(df)) or original_stored(df),
    )
    rng = random.Random(2)
    train_texts = [generate_patterned_text(rng) for _ in range(150)] + EDGE_CASE_TEXTS
    test_texts = (
        [generate_patterned_text(rng) for _ in range(20)]
        + EDGE_CASE_TEXTS
        + [" ".join(train_texts[:40])]
    )
    tree = fit_suffix_tree(create_documents_df(spark, enumerate(train_texts)))
    join_scores = collect_by_id(
        score_texts(create_documents_df(spark, enumerate(test_texts)), tree)
    )
    monkeypatch.undo()
    text_scan_parents = re.findall(
        r"(.*)\n.*FileScan parquet \S*\[text#.*Bucketed: true", "".join(plans)
    )
    assert len(text_scan_parents) == 2 and all(
        "Sort [" in line for line in text_scan_parents
    )
    broadcast_scores = collect_by_id(
        score_texts(create_documents_df(spark, enumerate(test_texts)), tree)
    )

    reference_scorer = build_reference_scorer(train_texts, TreeSettings())
    for i, text in enumerate(test_texts):
        assert join_scores[i].score == pytest.approx(reference_scorer(text))
        assert tuple(join_scores[i]) == pytest.approx(tuple(broadcast_scores[i]))


@pytest.mark.parametrize("sizes", [[], [1, 3], [500, 1, 70]])
def test_pack_unpack_round_trip(sizes):
    rows = (
        np.random.default_rng(0)
        .integers(0, 2**31, (sum(sizes), 3))
        .astype(suffix_tree.SYMBOL)
    )
    packed_table = pa.table(suffix_tree._pack(rows, np.array(sizes, np.int64)))
    assert suffix_tree._unpack(packed_table, 3).tobytes() == rows.tobytes()


def test_sample_base_scores_match_unigram_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts, denominator = compute_root_counts(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scored = collect_by_id(suffix_tree_scores(spark, sample_dir))
    train_tokens = counts.total()
    assert scored.keys() == texts.keys()
    for doc_id, row in scored.items():
        token_counts = [counts[token] for token in tokenize(texts[doc_id])]
        assert row[1:5] == (
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            train_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.1) / denominator) for n in token_counts), rel=1e-9
        )
    assert (
        sum(scored[doc_id].score - scored[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )


def test_empty_model_handles_duplicate_rows_and_empty_input(spark):
    tree = fit_suffix_tree(create_documents_df(spark, []))
    scored_df = score_texts(
        create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), tree
    )
    assert Counter(row[:5] for row in scored_df.collect()) == {
        (1, 3, 0, 0, 0): 2,
        (None, 1, 0, 0, 0): 1,
    }
    assert score_texts(create_documents_df(spark, []), tree).collect() == []


def test_fit_and_score_trains_only_on_rows_matching_predicate(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "HEAD_ROWS", 4)
    rng = random.Random(3)
    texts = [generate_patterned_text(rng) for _ in range(300)] + EDGE_CASE_TEXTS * 3
    docs_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "is_training", F.lit("x")
    )
    tree, scored_df = fit_and_score(
        docs_df, F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 4 > 1)
    )
    train_texts = [text for i, text in enumerate(texts) if i % 4 > 1]
    scored = collect_by_id(scored_df)
    reference_scorer = build_reference_scorer(train_texts, TreeSettings())
    assert tree.train_tokens == compute_root_counts(train_texts)[0].total()
    assert [scored[i].score for i in range(len(texts))] == pytest.approx(
        [reference_scorer(text) for text in texts]
    )


@pytest.mark.parametrize("known", [[], ["a", "bb", "é" * 30], ["a", "b", "cc"]])
def test_word_index_handles_hash_collisions(monkeypatch, known):
    monkeypatch.setattr(
        arrays,
        "hash_words",
        lambda words: np.array(list(map(len, words.to_pylist())), np.uint64),
    )
    index = arrays.WordIndex(pa.array(known, pa.string()))
    for words in ([], ["b", "a", "cc", "bb", "a", "é" * 30, "other"]):
        expected = [known.index(word) if word in known else -1 for word in words]
        assert index.positions(pa.array(words, pa.string())).tolist() == expected
