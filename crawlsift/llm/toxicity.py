"""Train a toxicity classifier from confirmed toxic and unlabelled documents, without negative examples.

Moderation confirms toxic documents but rarely clean ones. The non-negative risk estimator of Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017), estimates the loss on clean text by subtracting
the toxic contribution, weighted by the class *prior*, from the loss on unlabelled text and clamping the result at zero.

The model is linear in word, prefix and suffix features. Spark draws two bounded samples and selects the features that
are over-represented in the toxic one, NumPy fits their weights, and a single scan scores the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.arrays import (
    to_list_array,
    iter_text_chunks,
    lookup_indices,
    split_words,
)
from crawlsift.llm.columns import document_id, text_or_empty
from crawlsift.llm.frames import stored
from crawlsift.operators.skew import skew_join, join_small_table

# Byte lengths of the prefix and suffix features of a space-padded word. The longest prefix covers most words entirely.
PREFIX_BYTES = (4, 5, 6, 7, 8, 10, 32)
SUFFIX_BYTES = (4, 5, 6)
# Spurious matches accumulate with text length, so counts are normalized: roughly unscaled in short texts, divided by
# the square root of the length in medium texts, and converted to rates in long texts.
SHORT_TEXT_WORDS, LONG_TEXT_WORDS = 50, 2_000


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The two sample sizes cap the row count of the sparse matrix fitted on the driver.

    Features need a log-likelihood ratio of at least ``min_evidence``. ``penalty`` is the L1 regularization strength.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 30_000
    min_evidence: float = 6.0
    penalty: float = 1e-5
    steps: int = 400
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    features: pa.Array
    weights: np.ndarray
    bias: float


def estimate_toxic_prior(labels: DataFrame) -> float:
    """Estimate the class prior from a random sample's 0/1 ``toxic`` labels, smoothed to never be 0, 1 or undefined."""
    toxic_count, labelled_count = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic").isin(0, 1))
    ).first()
    return (toxic_count + 0.1) / (labelled_count + 1)


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a toxicity model, using documents whose ``doc_id`` is in ``toxic_ids`` as positive examples.

    Features come from the text only. Null text is treated as empty, texts are deduplicated, and rows without an id are
    excluded. If there are no positive examples or no discriminative features, the model predicts the prior for every
    text.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1")
    sample = _sample_training_texts(
        docs.select(document_id(), _valid_utf8_text()),
        toxic_ids.select(document_id()),
        settings,
    )
    features = _select_features(sample, settings)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), np.log(prior / (1 - prior)))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows, columns, values = _design_matrix(chunk["text"], features)
            sizes = np.bincount(rows, minlength=len(chunk))
            list_arrays = [
                to_list_array(columns.astype(np.int32), sizes),
                to_list_array(values.astype(np.float32), sizes),
            ]
            yield pa.record_batch(
                [chunk["toxic"], chunk["draw"], *list_arrays],
                ["toxic", "draw", "columns", "values"],
            )

    vectorized = sample.mapInArrow(
        vectorize, "toxic boolean, draw long, columns array<int>, values array<float>"
    )
    examples = vectorized.toArrow().sort_by(
        [("toxic", "ascending"), ("draw", "ascending")]
    )
    return ToxicityModel(
        features, *_minimize_risk(examples, len(features), prior, settings)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least 0.5, otherwise 0.

    The score depends only on the full text, so duplicate rows score the same, and null or empty texts are scored from
    the bias alone. Empty input produces empty output. Existing columns with the same names are overwritten.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = []
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
            rows, columns, values = _design_matrix(chunk["text"], model.features)
            logits.append(
                model.bias
                + np.bincount(rows, values * model.weights[columns], len(chunk))
            )
        return pa.array(_sigmoid(np.concatenate(logits)))

    return docs.withColumn("score", score(_valid_utf8_text())).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _sample_training_texts(
    docs: DataFrame, toxic_ids: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Draw two samples of distinct texts by lowest hash: one from confirmed ``toxic`` documents and one from all."""
    docs = docs.filter("doc_id IS NOT NULL").withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "text")
    )
    hashes = stored(docs.select("doc_id", "draw"))

    def sample_by_hash(df: DataFrame, sample_size: int, is_toxic: bool) -> DataFrame:
        # Hashes are uniform, so prefilter to a few times the sample size to keep the final sort small.
        fraction = (4 * sample_size + 100) / max(
            df.agg(F.approx_count_distinct("draw")).first()[0], 1
        )
        candidates = df.filter(F.col("draw") < (fraction - 0.5) * 2**64)
        deduplicated = candidates.groupBy("draw").agg(F.min("doc_id").alias("doc_id"))
        return (
            deduplicated.orderBy("draw")
            .limit(sample_size)
            .withColumn("toxic", F.lit(is_toxic))
        )

    toxic_sample = sample_by_hash(
        skew_join(hashes, toxic_ids.distinct(), ["doc_id"], "left_semi"),
        settings.max_toxic,
        True,
    )
    sample_keys = stored(
        toxic_sample.union(sample_by_hash(hashes, settings.max_unlabelled, False))
    )
    return stored(
        join_small_table(docs, sample_keys, ["doc_id", "draw"], "inner").dropDuplicates(
            ["toxic", "draw"]
        )
    )


def _word_counts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[pa.Array]]:
    """Return parallel arrays of text index, word index and count, plus the distinct words' features per affix type."""
    words, text_indices = split_words(pc.utf8_lower(texts))
    encoded = pc.ascii_trim(words, string.punctuation).dictionary_encode()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    padded = pc.binary_join_element_wise(
        " ", encoded.dictionary.cast(pa.string()), " ", ""
    ).cast(pa.binary())
    lengths = pc.binary_length(padded)
    affix_arrays = []
    for prev_size, size in pairwise((0, *PREFIX_BYTES)):
        affix_arrays.append(
            pc.if_else(
                pc.greater(lengths, prev_size), pc.binary_slice(padded, 0, size), None
            )
        )
    for size in SUFFIX_BYTES:
        affix_arrays.append(
            pc.if_else(
                pc.greater(lengths, size),
                pc.binary_slice(padded, -size, 2**31 - 1),
                None,
            )
        )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, affix_arrays


def _select_features(sample: DataFrame, settings: TrainingSettings) -> pa.Array:
    """Select features that are significantly over-represented in the toxic sample, counting each word once per text."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows, word_ids, _, affix_arrays = _word_counts(chunk["text"])
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
            doc_freqs = [
                np.bincount(ids, minlength=len(affix_arrays[0]))
                for ids in (word_ids[is_toxic], word_ids)
            ]
            for affixes in affix_arrays:
                table = pa.table(
                    [affixes, *doc_freqs], ["feature", "toxic", "all"]
                ).drop_null()
                totals = table.group_by("feature", use_threads=False).aggregate(
                    [("toxic", "sum"), ("all", "sum")]
                )
                yield from totals.select(
                    ["feature", "toxic_sum", "all_sum"]
                ).to_batches()

    counts = sample.mapInArrow(
        count_features, "feature binary, toxic_sum long, all_sum long"
    ).groupBy("feature")
    counts = stored(
        counts.agg(F.sum("toxic_sum").alias("toxic"), F.sum("all_sum").alias("uses"))
    )
    toxic_rate = (
        counts.agg(F.try_divide(F.sum("toxic"), F.sum("uses"))).first()[0] or 0.5
    )
    toxic_count = F.col("toxic")
    unlabelled_count = F.col("uses") - F.col("toxic")
    expected = F.col("uses") * toxic_rate
    log_likelihood_ratio = toxic_count * F.log(toxic_count / expected) + F.coalesce(
        unlabelled_count
        * F.log(F.try_divide(unlabelled_count, F.col("uses") - expected)),
        F.lit(0),
    )
    selected = counts.filter(
        (toxic_count > expected) & (log_likelihood_ratio >= settings.min_evidence)
    )
    return pa.array(
        sorted(bytes(row.feature) for row in selected.collect()), pa.binary()
    )


def _design_matrix(
    texts: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row."""
    rows, word_ids, counts, affix_arrays = _word_counts(texts)
    coords, feature_counts = [], []
    for affixes in affix_arrays:
        columns = lookup_indices(affixes, features)
        matched = np.flatnonzero((columns >= 0)[word_ids])
        coords.append(rows[matched] << 32 | columns[word_ids[matched]])
        feature_counts.append(counts[matched])
    coords, inverse_indices = np.unique(np.concatenate(coords), return_inverse=True)
    lengths = np.bincount(rows, counts, len(texts))[coords >> 32]
    scales = np.sqrt((1 + lengths / SHORT_TEXT_WORDS) * (1 + lengths / LONG_TEXT_WORDS))
    return (
        coords >> 32,
        coords & 0xFFFFFFFF,
        np.bincount(inverse_indices, np.concatenate(feature_counts)) / scales,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def risk_gradients(
    logits: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to each logit, using logistic loss.

    The risk is prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean)). A
    negative difference indicates overfitting, so in that case the step performs gradient ascent on the difference.
    """
    positive_weights = np.where(is_toxic, prior / is_toxic.sum(), 0)
    negative_weights = np.where(is_toxic, 0, 1 / (~is_toxic).sum()) - positive_weights
    scores = _sigmoid(logits)
    if (negative_weights * np.logaddexp(0, logits)).sum() < 0:
        return -negative_weights * scores
    return positive_weights * (scores - 1) + negative_weights * scores


def _minimize_risk(
    examples: pa.Table, num_features: int, prior: float, settings: TrainingSettings
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with full-batch Adam. Weights stay non-negative, as every feature indicates toxicity."""
    rows = pc.list_parent_indices(examples["columns"].combine_chunks()).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    is_toxic = examples["toxic"].to_numpy()
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, settings.steps + 1):
        logit_grads = risk_gradients(
            parameters[-1]
            + np.bincount(rows, values * weights[columns], len(is_toxic)),
            is_toxic,
            prior,
        )
        gradient = np.append(
            np.bincount(columns, values * logit_grads[rows], num_features)
            + settings.penalty,
            logit_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        lr = settings.learning_rate * (1 - step / (settings.steps + 1))
        parameters -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
