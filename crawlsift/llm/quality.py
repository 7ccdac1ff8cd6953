"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule has a few candidate cutoffs, and a *policy* selects at most one per rule. Calibration uses "Learn then Test"
(Angelopoulos et al., 2021): in every stratum, each policy gets an exact binomial test on hand-labelled good documents,
with a weighted Bonferroni correction over all strata and policies. The guarantee holds for any policy that passes, so
the one with the fewest misclassifications on the labelled documents is selected.

All steps are row-level Spark expressions or aggregations of a few numbers per document. No text is shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.columns import (
    WORD_PATTERN,
    bind_once,
    document_id,
    expand_struct,
    find_all,
    make_struct,
    text_or_empty,
)
from crawlsift.llm.frames import stored, unwrap_rows, wrap_rows
from crawlsift.operators.skew import skew_join, join_small_table, narrow_to

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class RatioRule:
    """Rejects a document if the ratio of two ``COUNT_COLUMNS`` exceeds a cutoff. Cutoffs go from lenient to strict."""

    name: str
    numerator: str
    denominator: str
    cutoffs: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.cutoffs or list(self.cutoffs) != sorted(self.cutoffs, reverse=True):
            raise ValueError(f"The cutoffs of {self.name} must descend")

    def score(self) -> Column:
        return F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))

    def ladder(self) -> Column:
        return F.lit([float(cutoff) for cutoff in self.cutoffs])


@dataclass(frozen=True)
class QualityRules:
    """Filter settings. With probability ``confidence``, the false rejection rate is at most ``risk`` in all strata.

    The guarantee covers documents that pass the fixed base rules: at least ``min_words`` words, with at most
    ``max_repeat_percent`` of them in repeated three-word windows. Labelled documents must be a random sample.
    """

    rules: tuple[RatioRule, ...] = (
        RatioRule("symbols", "n_symbols", "n_words", (1, 0.5, 0.25, 0.1)),
        RatioRule("long_words", "word_chars", "n_words", (20, 14, 10, 8)),
        RatioRule(
            "short_words", "n_words", "word_chars", (1 / 1.5, 1 / 2, 1 / 3, 1 / 4)
        ),
        RatioRule("repeated_lines", "n_dup_lines", "n_lines", (0.8, 0.6, 0.45, 0.3)),
        RatioRule("repeated_words", "n_repeat_words", "n_words", (0.45, 0.4, 0.3, 0.2)),
    )
    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 < self.confidence < 1 and self.rules):
            raise ValueError(
                "Give some rules, a risk between 0 and 1 and a confidence between 0.5 and 1"
            )

    def stratum_of_row(self) -> Column:
        return F.coalesce(F.col(self.stratum).cast("string"), F.lit("")).alias(
            "stratum"
        )

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def evaluate_quality(
    docs: DataFrame, policies: DataFrame, settings: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` and ``kept``, using policies from :func:`calibrate`.

    Null and empty texts have no words and fail the base rules. Long texts are not truncated. A null stratum is treated
    as "", and strata without a policy use only the base rules. A score equal to its cutoff passes. Rows are evaluated
    independently, regardless of duplicates or ids. Output columns overwrite input columns of the same name, and empty
    input returns an empty DataFrame.
    """
    return unwrap_rows(
        _apply_quality_rules(docs, policies, settings),
        *COUNT_COLUMNS,
        "base_failed",
        "failed_rules",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame, policies: DataFrame, settings: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with their columns unchanged."""
    return unwrap_rows(_apply_quality_rules(docs, policies, settings).filter("kept"))


def _apply_quality_rules(
    docs: DataFrame, policies: DataFrame, settings: QualityRules
) -> DataFrame:
    text_counts = wrap_rows(
        docs,
        settings.stratum_of_row(),
        expand_struct(compute_text_counts(text_or_empty())),
    )
    violations = (
        F.when(rule.score() > F.col("cutoffs")[rule.name], rule.name)
        for rule in settings.rules
    )
    return (
        join_small_table(
            text_counts, policies.select("stratum", "cutoffs"), ["stratum"]
        )
        .withColumns(
            {
                "base_failed": settings.base_failed(),
                "failed_rules": F.array_compact(F.array(*violations)),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def calibrate(
    docs: DataFrame, labels: DataFrame, settings: QualityRules = QualityRules()
) -> DataFrame:
    """Return a policy per ``stratum``: ``cutoffs`` by rule (null if disabled) and good and bad rejection counts.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values and null ids are ignored.
    Duplicate texts are not independent samples, so they count once, and as good if any copy is labelled good. If a
    stratum has too few good labels to reach significance (about 180 are needed with the defaults), all its rules stay
    disabled. Ties are broken by fewest rules, then by the most lenient cutoffs.
    """
    holdout = stored(_aggregate_holdout_counts(docs, labels, settings))
    stratum_totals = holdout.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad")
    )
    alphas = F.lit(
        _compute_significance_levels(settings, max(stratum_totals.count(), 1))
    )
    max_errors = F.transform(
        alphas,
        lambda alpha: max_tolerated_errors(F.col("n_good"), settings.risk, alpha),
    )

    # A policy is one cutoff index (rung_*) per rule, 0 if disabled. A document passes all policies up to its indices.
    index_cols = [f"rung_{i}" for i in range(len(settings.rules))]
    for name in index_cols:
        holdout = holdout.withColumn(name, F.explode(F.sequence(F.lit(0), name)))
    pass_counts = holdout.groupBy("stratum", *index_cols).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    policies = pass_counts.join(
        stratum_totals.withColumn("tolerated", max_errors), "stratum"
    ).withColumns(
        {
            "n_rules": sum((F.col(name) > 0).cast("int") for name in index_cols),
            "good_rejected": F.col("n_good") - F.col("good"),
            "bad_rejected": F.col("n_bad") - F.col("bad"),
        }
    )
    passes_test = F.col("good_rejected") <= F.get("tolerated", F.col("n_rules") - 1)
    cutoffs = make_struct(
        **{
            rule.name: F.get(rule.ladder(), F.col(name) - 1)
            for rule, name in zip(settings.rules, index_cols)
        }
    )
    policy = F.struct(
        cutoffs.alias("cutoffs"), "n_good", "n_bad", "good_rejected", "bad_rejected"
    )
    sort_key = F.struct(F.col("good_rejected") + F.col("bad"), "n_rules", *index_cols)
    best = (
        policies.filter((F.col("n_rules") == 0) | passes_test)
        .groupBy("stratum")
        .agg(F.min_by(policy, sort_key))
    )
    return stored(best.toDF("stratum", "policy").select("stratum", "policy.*"))


def _aggregate_holdout_counts(
    docs: DataFrame, labels: DataFrame, settings: QualityRules
) -> DataFrame:
    """Count distinct ``good`` and ``bad`` texts, grouped by stratum and the number of cutoffs passed for each rule."""
    labels = labels.filter(F.col("quality").isin(0, 1)).select(document_id(), "quality")
    texts = docs.select(
        document_id(), settings.stratum_of_row(), text_or_empty().alias("text")
    )
    text_counts = narrow_to(texts, labels, ["doc_id"]).select(
        "doc_id",
        "stratum",
        F.xxhash64("text").alias("text_hash"),
        expand_struct(compute_text_counts(F.col("text"))),
    )
    cutoff_indices = {
        f"rung_{i}": sum(
            (rule.score() <= cutoff).cast("int") for cutoff in rule.cutoffs
        )
        for i, rule in enumerate(settings.rules)
    }
    return (
        skew_join(
            text_counts.filter(~settings.base_failed()).withColumns(cutoff_indices),
            labels.distinct(),
            ["doc_id"],
            "inner",
        )
        .groupBy("stratum", "text_hash", *cutoff_indices)
        .agg(F.max("quality").alias("quality"))
        .groupBy("stratum", *cutoff_indices)
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("quality") == 0).alias("bad"),
        )
    )


def _compute_significance_levels(settings: QualityRules, n_strata: int) -> list[float]:
    """Return the significance levels for policies with 1, 2, ... enabled rules.

    The levels sum to ``1 - confidence`` over all strata and policies. Each policy size gets an equal share, so the few
    simple policies need less evidence than the many complex ones.
    """
    cutoff_counts = [len(rule.cutoffs) for rule in settings.rules]
    alpha_per_size = (1 - settings.confidence) / n_strata / len(cutoff_counts)
    return [
        alpha_per_size / sum(map(math.prod, combinations(cutoff_counts, size + 1)))
        for size in range(len(cutoff_counts))
    ]


def max_tolerated_errors(trials: Column, risk: float, alpha: Column) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if none. Requires ``alpha`` < 0.5.

    With k errors or fewer, the exact (Clopper-Pearson) upper bound on the error rate is at most ``risk``.
    """

    def accumulate_cdf(acc: Column, k: Column) -> Column:
        log_pmf = acc.log_mass + F.log((trials - k) / (k + 1) * (risk / (1 - risk)))
        log_cdf = acc.log_tail + F.log1p(F.exp(log_pmf - acc.log_tail))
        max_errors = F.when(acc.log_tail <= F.log(alpha), k).otherwise(acc.tolerated)
        return make_struct(log_mass=log_pmf, log_tail=log_cdf, tolerated=max_errors)

    log_pmf_zero = trials * math.log1p(-risk)
    initial = make_struct(
        log_mass=log_pmf_zero, log_tail=log_pmf_zero, tolerated=F.lit(-1).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * risk)), initial, accumulate_cdf
    ).tolerated


def compute_text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for a text. Only lines that contain a word are counted."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(words) > WINDOW_WORDS, _count_words_in_repeated_windows(words)
            ).otherwise(0),
        )
        return make_struct(
            **{
                name: value.cast("long")
                for name, value in zip(COUNT_COLUMNS, counts, strict=True)
            }
        )

    tokenized = make_struct(
        words=find_all(text, WORD_PATTERN),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    return bind_once(tokenized, lambda parts: build_counts(parts.words, parts.lines))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a repeated window.

    Candidates are found by sorting longs that pack each window's hash (high bits) and start index (low bits). Their
    words are then compared to rule out hash collisions.
    """

    def pack_window(start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS))),
                32,
            )
            + start
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return make_struct(
            phrase=F.concat_ws(
                " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
            ),
            start=start,
        )

    packed_windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_window
    )
    candidates = _find_items_with_duplicate_keys(
        packed_windows, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _find_items_with_duplicate_keys(
        F.transform(candidates, unpack_window), lambda window: window.phrase
    )
    word_indices = F.transform(
        repeated,
        lambda window: F.array(
            *(window.start + offset for offset in range(WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _find_items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return bind_once(F.sort_array(items), select_duplicates)
