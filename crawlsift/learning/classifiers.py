"""Classifiers that predict from markup whether a posting is film work and which stage a page belongs to.

Both hash a page's distinct tokens into a fixed-size vector and fit a logistic regression, so no vocabulary is needed
and the model does not grow with the data. Every fifth labelled page, by ``page_id``, is held out for testing.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.layouts import POSTING_URL
from crawlsift.learning.features import extract_tag_features, extract_visible_words
from crawlsift.operators.pages import (
    current_pages,
    is_usable,
    usable_fetches,
    with_url_key,
)
from crawlsift.scratch import materialize

HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Predictions:
    """Per-page predictions, holdout accuracy and the saved model's path (``None`` if no model was trained)."""

    pages: DataFrame
    accuracy: DataFrame
    model_path: str | None


def posting_relevance(
    fetches: DataFrame, verdicts: DataFrame, model_dir: str, num_features: int = 2**14
) -> Predictions:
    """Score every usable fetch of a board posting with the probability that it is film work.

    A page is labelled only if its manual verdicts agree. If the training set lacks either class, all scores are 0.5.
    """
    labels = _filter_unanimous_labels(
        verdicts.filter(F.col("relevant").isin(0, 1)), "page_id", "relevant"
    )
    postings = fetches.filter(is_usable() & F.col("url").contains(POSTING_URL))
    tokens = postings.select(
        "page_id", extract_visible_words("html").alias("tokens")
    ).dropDuplicates(["page_id"])
    pages = materialize(
        tokens.join(labels, "page_id", "left").withColumn(
            "split", _assign_split("relevant")
        )
    )

    train = pages.filter("split = 'train'")
    model_path = None
    if train.select("relevant").distinct().count() < 2:
        scored = pages.withColumn("score", F.lit(0.5))
    else:
        classifier = LogisticRegression(
            labelCol="relevant",
            regParam=0.01,
            standardization=False,
            maxIter=15,
            tol=1e-3,
        )
        model_path = _save_model(
            Pipeline(stages=[_build_hashing_tf(num_features), classifier]).fit(train),
            model_dir,
        )
        scored = (
            PipelineModel.load(model_path)
            .transform(pages)
            .withColumn("score", vector_to_array("probability")[1])
        )

    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    result = materialize(
        scored.select("page_id", "split", "score", predicted, "relevant")
    )
    return Predictions(
        result.drop("relevant"),
        _compute_holdout_accuracy(result, "relevant", "predicted"),
        model_path,
    )


def predict_page_stage(
    fetches: DataFrame, requests: DataFrame, model_dir: str, num_features: int = 2**11
) -> Predictions:
    """Predict the stage of every current page, training on pages with exactly one stage in the request log."""
    labels = _filter_unanimous_labels(
        with_url_key(requests).withColumnRenamed("stage", "logged_stage"),
        "url_key",
        "logged_stage",
    )
    tag_features = extract_tag_features("html", with_neighbours=True).alias("tokens")
    tokens = current_pages(
        usable_fetches(fetches).select("url_key", "page_id", tag_features)
    )
    labelled = tokens.join(labels, "url_key", "left").drop("url_key")
    pages = materialize(labelled.withColumn("split", _assign_split("logged_stage")))

    train = pages.filter("split = 'train'")
    model_path = None
    if train.isEmpty():
        predicted = pages.withColumn("predicted_stage", F.lit(None).cast("string"))
    else:
        # Most pages share their features with many others, so collapse duplicates into one weighted row.
        weighted_train = materialize(train.groupBy("tokens", "logged_stage").count())
        label_indexer = StringIndexer(
            inputCol="logged_stage", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(weighted_train)
        classifier = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=0.001,
            maxIter=15,
            tol=1e-3,
        )
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_stage",
            labels=label_indexer.labels,
        )
        pipeline = Pipeline(
            stages=[_build_hashing_tf(num_features), classifier, label_converter]
        )
        model_path = _save_model(
            pipeline.fit(label_indexer.transform(weighted_train)), model_dir
        )
        predicted = PipelineModel.load(model_path).transform(pages)

    result = materialize(
        predicted.select("page_id", "logged_stage", "split", "predicted_stage")
    )
    return Predictions(
        result,
        _compute_holdout_accuracy(result, "logged_stage", "predicted_stage"),
        model_path,
    )


def _filter_unanimous_labels(labels: DataFrame, key: str, label_col: str) -> DataFrame:
    label_ranges = labels.groupBy(key).agg(
        F.min(label_col).alias(label_col), F.max(label_col).alias("_highest")
    )
    return label_ranges.filter(F.col(label_col) == F.col("_highest")).drop("_highest")


def _assign_split(label_col: str) -> Column:
    is_held_out = F.col("page_id") % HOLDOUT_MODULUS == 0
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _build_hashing_tf(num_features: int) -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )


def _save_model(model: PipelineModel, model_dir: str) -> str:
    path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.write().save(path)
    return path


def _compute_holdout_accuracy(
    pages: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute holdout accuracy per label, plus an overall row with a null label."""
    is_correct = (F.col(label_col) == F.col(prediction_col)).cast("int")
    holdout = pages.filter("split = 'test'").withColumn("_right", is_correct)
    return holdout.rollup(label_col).agg(
        F.count("*").alias("test_pages"), F.avg("_right").alias("accuracy")
    )
