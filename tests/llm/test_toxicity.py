import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlsift.llm.queries import toxicity_scores
from crawlsift.llm.toxicity import (
    TrainingSettings,
    risk_gradients,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    number_to_word,
)


def test_gradients_match_finite_differences_and_reverse_for_negative_risk():
    is_toxic = np.array([True, True, False, False, False])
    prior = 0.3

    def clean_risk(margins):
        return (
            np.logaddexp(0, margins[~is_toxic]).mean()
            - prior * np.logaddexp(0, margins[is_toxic]).mean()
        )

    def numerical_gradient(risk_fn, margins):
        return [
            (risk_fn(margins + step) - risk_fn(margins - step)) / 2e-6
            for step in 1e-6 * np.eye(5)
        ]

    def total_risk(margins):
        return prior * np.logaddexp(0, -margins[is_toxic]).mean() + clean_risk(margins)

    small_margins = np.array([1.0, 0.5, 1.0, -1.0, -2.0])
    overfit_margins = np.array([9.0, 8.0, -4.0, -5.0, -6.0])
    assert clean_risk(overfit_margins) < 0 < clean_risk(small_margins)
    assert risk_gradients(small_margins, is_toxic, prior) == pytest.approx(
        numerical_gradient(total_risk, small_margins), abs=1e-6
    )
    assert -risk_gradients(overfit_margins, is_toxic, prior) == pytest.approx(
        numerical_gradient(clean_risk, overfit_margins), abs=1e-6
    )


def generate_synthetic_text(doc_id):
    """Generate a text; every fifth one is "toxic" and contains synthetic insults, each built from one of two stems."""
    rng = random.Random(doc_id)
    insults = [
        f"{rng.choice(['Grumb', 'snarf'])}{rng.randrange(1000)}!"
        for _ in range(3 * (doc_id % 5 == 0))
    ]
    return " ".join([generate_text(doc_id, 80, vocabulary=400), *insults])


def test_detects_unlabelled_and_unseen_toxic_texts(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_synthetic_text(doc_id)) for doc_id in range(1500)]
        + [(None, None), (0, "")],
    )
    positives_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (None, 0, *range(0, 1500, 20))], "doc_id long"
    )
    model = train_toxicity(
        docs_df, positives_df, prior=0.2, settings=TrainingSettings(max_unlabelled=1200)
    )

    rows = [(doc_id, generate_synthetic_text(doc_id)) for doc_id in range(1000, 2000)]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000, vocabulary=400),
    ]
    test_df = create_documents_df(
        spark, rows + [(None, text) for text in edge_cases]
    ).withColumn("score", F.lit("x"))
    results = (
        score_toxicity(test_df, model).select("doc_id", "score", "predicted").collect()
    )
    assert len(results) == len(rows) + len(edge_cases) and all(
        0 <= row.score <= 1 for row in results
    )
    assert {row.doc_id for row in results if row.predicted} == set(range(1000, 2000, 5))


def test_retains_all_informative_features_and_scores_duplicates_equally(spark):
    # Each synthetic insult is the only signal in its five texts, so the model needs all of them.
    insults = [f"q{number_to_word(i)}" for i in range(400)]
    rows = [
        (i, f"{generate_text(i, 8, vocabulary=30)} {insults[i % 400] * (i < 2000)}")
        for i in range(20_000)
    ]
    model = train_toxicity(
        create_documents_df(spark, rows),
        spark.range(2000).toDF("doc_id"),
        0.1,
        TrainingSettings(min_evidence=3),
    )
    scores = [
        row.score
        for row in sorted(
            score_toxicity(
                create_documents_df(spark, [*enumerate(insults)] * 2), model
            ).collect()
        )
    ]
    assert (
        len(model.features) > 1_500
        and min(scores) > 0.5
        and scores[::2] == scores[1::2]
    )


def test_empty_training_set_falls_back_to_prior(spark):
    model = train_toxicity(
        create_documents_df(spark, []), create_documents_df(spark, []), prior=0.1
    )
    assert score_toxicity(create_documents_df(spark, [(1, "text")]), model).first()[
        -2:
    ] == (pytest.approx(0.1), 0)
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_by_id(toxicity_scores(spark, sample_dir))
    labelled_scores = [
        (row["toxic"], scores[row["doc_id"]])
        for row in read_sample_rows(sample_dir, "labels")
    ]
    y_true, y_pred = np.array(
        [(label, row.predicted) for label, row in labelled_scores if row.held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.7

    labels = read_sample_rows(sample_dir, "labels")
    flipped_labels = [
        row
        | {"toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == scores
