import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsift.llm import frames
from crawlsift.llm.mixing import (
    LEARNED_TOPICS_MIXTURE,
    MixtureConfig,
    TemperatureTarget,
    annotate_mixture,
    sample_mixture,
)
from crawlsift.llm.queries import mixture_sample
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


def count_tokens_by(rows, column, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * weight_fn(row)
    return token_counts


def test_raking_satisfies_three_correlated_marginals(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        source = rng.choices("abc", [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [4 if source == "a" else 1, 1])[0]
        # Synthetic text: one topic keyword followed by filler words.
        keyword = rng.choices(["Court,", "nothing"], [2 if lang == "de" else 1, 2])[0]
        rows.append(
            (
                doc_id,
                keyword + " x" * rng.randrange(20, 60 if source == "b" else 30),
                lang,
                source,
            )
        )
    targets = {
        "source": TemperatureTarget(0),
        "lang": {"en": 1, "de": 1, "absent": 5},
        "topic": {"law": 2, "general": 3},
    }
    annotated = annotate_mixture(
        create_documents_df(spark, rows), MixtureConfig(targets, token_share=0.3)
    ).collect()

    token_budget = 0.3 * sum(len(row[1].split()) for row in rows)
    expected_shares = {
        "source": dict.fromkeys("abc", 1 / 3),
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"law": 0.4, "general": 0.6},
    }
    for column, shares in expected_shares.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert count_tokens_by(
            annotated, column, lambda row: row.probability
        ) == pytest.approx(expected, rel=2e-3)
        assert count_tokens_by(
            annotated, column, lambda row: row.selected
        ) == pytest.approx(expected, rel=0.12)

    # Raking applies one multiplicative factor per marginal, so it preserves the interactions in the corpus.
    cell_probs = {
        (row.source, row.lang, row.topic): row.probability for row in annotated
    }
    design_matrix = np.array(
        [[value in cell for value in (*"abc", "en", "law")] for cell in cell_probs],
        float,
    )
    assert np.linalg.lstsq(design_matrix, np.log(list(cell_probs.values())))[
        1
    ] == pytest.approx(0, abs=1e-12)


def test_handles_edge_cases_and_source_smaller_than_target(spark):
    rows = [
        (doc_id, text, None, "unlisted") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "tiny text", None, None)] * 2 + [
        (10, "word " * 100_000, "en", "big"),
        (11, None, "en", "big"),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {name: F.lit("x") for name in ("topic", "draw", "probability")}
    )
    mixture = MixtureConfig({"source": {"": 1, "big": 1}}, token_share=0.5)

    probabilities = {
        row.source: row.probability for row in annotate_mixture(docs, mixture).collect()
    }
    assert probabilities == pytest.approx(
        {"unlisted": 0, None: 1, "big": 0.25}, abs=1e-3
    )
    sampled_df = sample_mixture(docs, mixture)
    assert (
        sampled_df.dtypes == docs.dtypes
        and sampled_df.filter("doc_id IS NULL").count() == 2
    )


def test_distributed_raking_matches_single_task(spark, monkeypatch):
    docs = create_documents_df(
        spark, [(i, "x " * (10 + i), "ab"[i % 2], "pqr"[i % 3]) for i in range(12)]
    )
    mixture = MixtureConfig({"source": TemperatureTarget(0), "lang": {"a": 2, "b": 1}})
    single_task = dict(
        annotate_mixture(docs, mixture).select("doc_id", "probability").collect()
    )
    monkeypatch.setattr(frames, "ONE_TASK_BYTES", -1)
    distributed = dict(
        annotate_mixture(docs, mixture).select("doc_id", "probability").collect()
    )
    assert distributed == pytest.approx(single_task, rel=1e-12)


def test_sample_data_matches_reference_raking(spark, sample_dir):
    assert_matches_reference_raking(
        mixture_sample(spark, sample_dir).collect(), MixtureConfig()
    )


def test_learned_topics_split_sample_data_and_match_reference_raking(spark, sample_dir):
    rows = annotate_mixture(
        frames.read_documents(spark, sample_dir), LEARNED_TOPICS_MIXTURE
    ).collect()
    assert Counter(row.topic for row in rows).most_common(1)[0][1] < len(rows) / 3
    assert_matches_reference_raking(rows, LEARNED_TOPICS_MIXTURE)


def assert_matches_reference_raking(rows, mixture):
    tokens = np.array([row.n_tokens for row in rows])
    probabilities = np.full(len(rows), mixture.token_share)
    codes = {
        name: np.unique([row[name] or "" for row in rows], return_inverse=True)[1]
        for name in mixture.targets
    }
    target_totals = {}
    for name, target in mixture.targets.items():
        temperature_factors = np.maximum(np.bincount(codes[name], tokens), 1)[
            codes[name]
        ] ** (target.exponent - 1)
        weights = tokens * temperature_factors
        if target.yields:
            strata = np.unique(
                [codes[column] for column in target_totals], axis=1, return_inverse=True
            )[1].ravel()
            weights *= probabilities
            weights *= (
                np.bincount(strata, tokens * probabilities)
                / np.bincount(strata, weights)
            )[strata]
            probabilities *= temperature_factors / np.average(
                temperature_factors, weights=tokens
            )
        target_totals[name] = (
            np.bincount(codes[name], weights)
            / weights.sum()
            * tokens.sum()
            * mixture.token_share
        )
        for marginal in list(target_totals) * 100:
            factors = target_totals[marginal] / np.bincount(
                codes[marginal], tokens * probabilities
            )
            probabilities = np.minimum(probabilities * factors[codes[marginal]], 1)
    for name, totals in target_totals.items():
        assert np.bincount(
            codes[name], tokens * [row.probability for row in rows]
        ) == pytest.approx(totals, rel=2e-3)
    assert [row.probability for row in rows] == pytest.approx(
        list(probabilities), rel=5e-3
    )


def test_uses_existing_topic_column_and_breaks_derived_topic_ties_by_name(spark):
    docs = create_documents_df(
        spark, [(doc_id, "server court", "en", "web") for doc_id in range(100)]
    )
    assert annotate_mixture(docs).select("topic").distinct().collect() == [("law",)]
    labelled_df = docs.withColumn(
        "topic", F.when(F.col("doc_id") < 80, "news").otherwise("code")
    )
    annotated_df = annotate_mixture(
        labelled_df, MixtureConfig({"topic": {"news": 1, "code": 1}}, token_share=0.2)
    )
    assert dict(annotated_df.select("topic", "probability").collect()) == pytest.approx(
        {"news": 0.125, "code": 0.5}
    )


def test_raises_on_unmatched_targets_or_non_convergence(spark):
    docs = create_documents_df(
        spark, [(1, "x " * 9, "en", "a"), (2, "x", "de", "a"), (3, "x", "de", "b")]
    )
    with pytest.raises(ValueError, match="topic"):
        annotate_mixture(docs, MixtureConfig({"topic": {"news": 1}}))
    with pytest.raises(ValueError, match="not settled"):
        annotate_mixture(
            docs,
            MixtureConfig(
                {"source": TemperatureTarget(0), "lang": TemperatureTarget(0)},
                token_share=0.1,
                max_sweeps=2,
            ),
        )


def test_learned_topics_separate_subjects_per_language_regardless_of_partitioning(
    spark,
):
    rng, rows, true_labels = random.Random(1), [], {}
    for doc_id in range(1500):
        # Synthetic text: subject-specific words plus words shared by all subjects.
        lang, subject = true_labels[doc_id] = rng.choice(
            ["en", "en", "de"]
        ), rng.randrange(4)
        words = [f"{lang}{subject}x{rng.randrange(60)}" for _ in range(20)]
        rows.append(
            (
                doc_id,
                " ".join(words + [f"{lang}{rng.randrange(400)}" for _ in range(60)]),
                lang,
                "web",
            )
        )
    rows += [(None, text, None, "web") for text in EDGE_CASE_TEXTS * 2]
    mixture = MixtureConfig(
        {"lang": {"en": 1, "de": 1}, "topic": TemperatureTarget(0.9, yields=True)},
        0.2,
        topic_words=None,
    )
    colliding_columns = {name: F.lit("x") for name in ("words", "topics", "value_0")}
    annotated, single_partition = (
        annotate_mixture(
            create_documents_df(spark, rows, n).withColumns(colliding_columns), mixture
        ).collect()
        for n in (3, 1)
    )

    assert Counter((row.doc_id, row.topic) for row in annotated) == Counter(
        (row.doc_id, row.topic) for row in single_partition
    )
    assert {row.topic for row in annotated if row.doc_id is None} == {"general"}
    contingency = Counter(
        (row.topic, true_labels[row.doc_id])
        for row in annotated
        if row.doc_id is not None
    )
    majority_counts = {
        topic: count for (topic, _), count in reversed(contingency.most_common())
    }
    assert sum(majority_counts.values()) > 0.95 * len(true_labels)
    tokens_by_lang = count_tokens_by(annotated, "lang", lambda row: row.probability)
    assert tokens_by_lang["en"] == pytest.approx(tokens_by_lang["de"], rel=2e-3)


@pytest.mark.parametrize("mixture", [MixtureConfig(), LEARNED_TOPICS_MIXTURE])
def test_empty_input_returns_no_rows(spark, mixture):
    assert annotate_mixture(create_documents_df(spark, []), mixture).collect() == []
