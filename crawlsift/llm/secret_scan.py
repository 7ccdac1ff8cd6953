"""Detect credentials in text using known patterns and randomness tests on long strings.

A *candidate* is a long run of characters commonly used in keys. Its encoding is inferred, and four tests check whether
it could be a uniform random string in that encoding: chi-squared tests on its symbols and character classes (digits,
lowercase, uppercase), a runs test around the alphabet's midpoint, and a serial correlation test. The results are
combined with Simes' method. P-values are roughly uniform for keys, and near 0 for identifiers and prose. Runs with
separators, such as paths or names with an embedded key, are also split on the separators and long segments are tested.

The tests have less power on short strings, so p-value thresholds are computed per encoding and length band from all
candidates in the corpus; see :func:`discovery_thresholds`. Texts are read once and never shuffled.
"""

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.columns import (
    bind_once,
    find_all,
    make_struct,
    cumulative_sum,
    text_or_empty,
    total,
)
from crawlsift.llm.frames import stored

# Span kinds, in tie-break order for spans with the same start offset.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"

# Alphabets from smallest to largest; a candidate uses the first that matches. A single-case string with no digits is
# far more likely to be a word than a key, so single-case alphabets apply only to candidates that contain a digit.
ONE_CASE_ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
}
ENCODINGS = ONE_CASE_ENCODINGS | {
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64url": string.digits + string.ascii_letters + "-_",
}
# A key may itself contain "+/" or "-_", so a run is segmented once per alphabet below. A segment may be the whole run.
PIECE_ENCODINGS = ("base62", "base64", "base64url")
CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[^0-9a-zA-Z]")
# P-values are binned on a log scale, with four bins per factor of two. The last bin includes all smaller values.
BINS_PER_HALVING, LAST_BIN = 4, 256


@dataclass(frozen=True)
class SecretScanSettings:
    """``miss_rate`` bounds the share of random strings missed; ``false_discovery_rate`` the share of false findings."""

    min_length: int = 20
    miss_rate: float = 0.01
    false_discovery_rate: float = 0.05


def scan_secrets(
    docs: DataFrame, settings: SecretScanSettings = SecretScanSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: structs of ``kind``, ``start``, ``end``, ``encoding`` and ``p_value``.

    For assignments, the span covers the value and ``match_start`` is the offset of the keyword. For other kinds,
    ``match_start`` equals ``start``. Offsets are in code points, end exclusive. Spans are sorted by start, then in
    ``KINDS`` order; spans of different kinds may overlap. ``encoding`` and ``p_value`` are set only for kind "random".
    Null and empty texts have no spans, and long texts are not truncated. Each input row produces one output row
    regardless of its id, but strings are deduplicated when computing thresholds. Segments of a split run are dropped if
    nested in another finding, but may partially overlap. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    text = text_or_empty()
    candidates = _find_random_candidates(text, settings.min_length)
    scanned = stored(
        docs.select(
            "doc_id",
            _find_pattern_spans(text).alias("shaped"),
            candidates.alias("candidates"),
        )
    )

    # Safe to collect: at most one threshold per encoding and power-of-two length band, so fewer than 300 rows.
    thresholds = discovery_thresholds(
        scanned.select(F.inline("candidates")), settings
    ).collect()
    threshold_map = F.create_map(
        *(F.lit(value) for row in thresholds for value in row)
    ).cast("map<string,double>")
    findings = F.filter(
        "candidates",
        lambda candidate: candidate.p_value
        > F.try_element_at(threshold_map, candidate.band),
    )
    findings = _drop_nested_candidates(findings)
    random_spans = F.transform(
        findings,
        lambda candidate: _build_span(
            "random", candidate, candidate.encoding, candidate.p_value
        ),
    )
    sorted_spans = F.sort_array(F.concat("shaped", random_spans))
    return scanned.select(
        "doc_id",
        F.transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans"),
    )


def discovery_thresholds(
    candidates: DataFrame, settings: SecretScanSettings = SecretScanSettings()
) -> DataFrame:
    """Compute the ``threshold`` per ``band`` above which a ``p_value`` is a finding, omitting bands with no findings.

    The threshold is the lowest value that meets two conditions, which control false negatives and false positives:

    - Benjamini-Hochberg at ``miss_rate`` does not reject the randomness hypothesis for any candidate above it.
    - Random strings have uniform p-values, so twice the count above 0.5 estimates their number (Storey, 2002).
      Candidates above the threshold in excess of the expected random count, allowing for sampling error, are treated as
      false positives. These make up at most ``false_discovery_rate`` of the findings.
    """
    neg_log2_p = -F.log2(
        F.greatest("p_value", F.lit(2.0 ** (-LAST_BIN / BINS_PER_HALVING)))
    )
    histogram = (
        candidates.select(
            "band", "fingerprint", F.floor(neg_log2_p * BINS_PER_HALVING).alias("bin")
        )
        .distinct()
        .groupBy("band", "bin")
        .count()
    )
    band_window = Window.partitionBy("band")
    upper, lower = (
        F.pow(F.lit(0.5), (F.col("bin") + edge) / BINS_PER_HALVING) for edge in (0, 1)
    )
    bin_stats = histogram.withColumns(
        {
            "tested": F.sum("count").over(band_window),
            "above": F.sum("count").over(band_window.orderBy("bin")),
            "over_half": F.sum(
                F.when(F.col("bin") < BINS_PER_HALVING, F.col("count")).otherwise(0)
            ).over(band_window),
        }
    )
    rank = F.col("tested") - F.col("above") + F.col("count")
    first_rejected = F.min(
        F.when(upper <= settings.miss_rate * rank / F.col("tested"), F.col("bin"))
    ).over(band_window)
    max_random_above = 2 * (F.sqrt("over_half") + 1.5) ** 2 * (1 - lower)
    return (
        bin_stats.withColumn(
            "first_rejected", F.coalesce(first_rejected, F.lit(LAST_BIN))
        )
        .filter(F.col("bin") < F.col("first_rejected"))
        .filter(
            F.col("above") - max_random_above
            <= settings.false_discovery_rate * F.col("above")
        )
        .groupBy("band")
        .agg(F.min(lower).alias("threshold"))
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each match. Offsets are derived from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = cumulative_sum(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: make_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind_once(find_all(text, pattern), add_offsets)


def _build_span(
    kind: str,
    match: Column,
    encoding: Column | None = None,
    p_value: Column | None = None,
) -> Column:
    return make_struct(
        start=match.start,
        order=F.lit(KINDS.index(kind)),
        end=match.end,
        kind=F.lit(kind),
        encoding=F.lit(encoding).cast("string"),
        p_value=F.lit(p_value).cast("double"),
        match_start=match.start,
    )


def _find_pattern_spans(text: Column) -> Column:
    def build_value_span(match: Column) -> Column:
        value_length = F.length(F.regexp_extract(match.value, ASSIGNMENT, 2))
        return _build_span("assign", match).withField("start", match.end - value_length)

    assignment_spans = F.transform(_find_matches(text, ASSIGNMENT), build_value_span)
    return F.concat(
        F.filter(
            assignment_spans, lambda span: span.end - span.start >= MIN_ASSIGNED_LENGTH
        ),
        F.transform(
            _find_matches(text, ACCESS_KEY), lambda match: _build_span("access", match)
        ),
        F.transform(
            _find_matches(text, HEX_RUN), lambda match: _build_span("hex", match)
        ),
    )


def _find_random_candidates(text: Column, min_length: int) -> Column:
    def score_candidate(match: Column, encoding: Column) -> Column:
        return make_struct(
            start=match.start,
            end=match.end,
            encoding=encoding.label,
            band=F.concat_ws(
                "/", encoding.label, F.floor(F.log2(match.end - match.start + 0.5))
            ),
            fingerprint=F.xxhash64(match.value),
            p_value=simes_p_value(randomness_tests(match.value, encoding)),
        )

    def find_runs(source: Column, alphabet: str) -> Column:
        return _find_matches(source, f"[{alphabet}]{{{max(min_length, 2)},}}")

    def split_run(run: Column) -> Column:
        def to_absolute_offsets(segment: Column) -> Column:
            return make_struct(
                start=run.start + segment.start,
                end=run.start + segment.end,
                value=segment.value,
            )

        segments = F.concat(
            *(
                find_runs(run.value, re.escape(ENCODINGS[label]))
                for label in PIECE_ENCODINGS
            )
        )
        has_separators = run.value.rlike("[+/_-]")
        return F.when(
            has_separators,
            F.transform(_deduplicate_structs(segments), to_absolute_offsets),
        ).otherwise(F.array(run))

    matches = F.flatten(F.transform(find_runs(text, "A-Za-z0-9+/_-"), split_run))
    return F.transform(
        matches,
        lambda match: bind_once(
            infer_encoding(match.value), partial(score_candidate, match)
        ),
    )


def _deduplicate_structs(structs: Column) -> Column:
    """Deduplicate an array of structs by sorting, since ``array_distinct`` compares all pairs of structs."""

    def drop_adjacent_duplicates(sorted_structs: Column) -> Column:
        return F.filter(
            sorted_structs,
            lambda item, i: ~item.eqNullSafe(F.get(sorted_structs, i - 1)),
        )

    return bind_once(F.sort_array(structs), drop_adjacent_duplicates)


def _drop_nested_candidates(candidates: Column) -> Column:
    """Drop candidates whose span is fully contained in another candidate's span."""

    def drop_nested(sorted_candidates: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_candidates,
                lambda candidate, i: candidate.end
                > F.coalesce(F.get(max_ends, i - 1), F.lit(0)),
            )

        return bind_once(
            cumulative_sum(
                F.transform(sorted_candidates, lambda candidate: candidate.end),
                F.greatest,
            ),
            filter_by_max_end,
        )

    keyed = F.transform(
        candidates,
        lambda span: make_struct(start=span.start, longer=-span.end, candidate=span),
    )
    return bind_once(
        F.transform(F.sort_array(keyed), lambda item: item.candidate), drop_nested
    )


def infer_encoding(value: Column) -> Column:
    """Return the ``label``, ``alphabet`` and class ``shares`` of the first match in ``ENCODINGS``, or null if none."""
    branches = []
    for label, alphabet in ENCODINGS.items():
        in_alphabet = ~value.rlike(f"[^{re.escape(alphabet)}]")
        shares = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in CHARACTER_CLASSES
        ]
        encoding = make_struct(
            label=F.lit(label), alphabet=F.lit(alphabet), shares=F.lit(shares)
        )
        branches.append(
            F.when(
                (
                    in_alphabet & value.rlike("[0-9]")
                    if label in ONE_CASE_ENCODINGS
                    else in_alphabet
                ),
                encoding,
            )
        )
    return F.coalesce(*branches)


def randomness_tests(value: Column, encoding: Column) -> Column:
    """Return an array of p-values for the symbol uniformity, class uniformity, runs and serial correlation tests."""
    base = F.length(encoding.alphabet)

    def compute_p_values(symbols: Column) -> Column:
        length = F.size(symbols)

        def squared_count(character: Column) -> Column:
            return F.pow(length - F.length(F.replace(value, character)), 2).cast("long")

        def sum_adjacent_pairs(pair_fn: Callable[[Column, Column], Column]) -> Column:
            return total(
                F.zip_with(
                    F.slice(symbols, 1, length - 1),
                    F.slice(symbols, 2, length - 1),
                    pair_fn,
                )
            )

        symbol_chi2 = (
            total(F.transform(F.split(encoding.alphabet, ""), squared_count))
            / length
            * base
            - length
        )
        class_chi2 = -length + sum(
            F.coalesce(
                F.try_divide(
                    F.regexp_count(value, F.lit(pattern)) ** 2,
                    length * encoding.shares[i],
                ),
                F.lit(0),
            )
            for i, pattern in enumerate(CHARACTER_CLASSES)
        )
        sign_changes = sum_adjacent_pairs(
            lambda left, right: (left * right < 0).cast("int")
        )
        covariance = sum_adjacent_pairs(lambda left, right: left * right)
        return F.array(
            _chi_squared_tail(symbol_chi2, base - 1),
            _chi_squared_tail(
                class_chi2, F.size(F.array_remove(encoding.shares, 0.0)) - 1
            ),
            2
            * _normal_tail(
                (F.abs(2 * sign_changes - (length - 1)) - 1) / F.sqrt(length - 1)
            ),
            2
            * _normal_tail(
                F.abs(covariance) / ((base * base - 1) / 3 * F.sqrt(length - 1))
            ),
        )

    # Map symbols to odd integers centred on 0, with variance (base * base - 1) / 3.
    centred = F.transform(
        F.split(value, ""),
        lambda symbol: 2 * F.instr(encoding.alphabet, symbol) - base - 1,
    )
    return bind_once(centred, compute_p_values)


def simes_p_value(p_values: Column) -> Column:
    """Combine p-values with Simes' method. Unlike Fisher's, it allows the runs and correlation tests to be dependent."""

    def min_adjusted_p_value(sorted_p: Column) -> Column:
        return F.least(
            F.array_min(
                F.transform(sorted_p, lambda p, rank: p * F.size(sorted_p) / (rank + 1))
            ),
            F.lit(1.0),
        )

    return bind_once(F.sort_array(p_values), min_adjusted_p_value)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * dof)
    tail = _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))
    return F.when(dof > 0, tail).otherwise(1.0)


def _normal_tail(z_score: Column) -> Column:
    """Approximate P(Z > z_score) with formula 26.2.17 of Abramowitz and Stegun."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(z))
        series = t * (
            0.319381530
            + t
            * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))
        )
        tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
        return F.abs((z < 0).cast("int") - tail)

    return bind_once(z_score, approximate_tail)
