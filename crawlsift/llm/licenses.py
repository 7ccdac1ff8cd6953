"""Detect licenses by the digest of their canonical form.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list numbering,
copyright statements and replaceable holder names, and normalizes equivalent spellings. The SHA-256 of a document's full
canonical text is matched against the digests of known license variants. To find licenses and notices embedded in longer
texts, the same lookup is applied to each paragraph, each line, and each run of lines with the prefix and length of a
known variant. Matching is exact: a text that differs by a single word is treated as a different license.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.columns import bind_once, make_struct, cumulative_sum, text_or_empty
from crawlsift.llm.frames import stored
from crawlsift.llm.license_texts import list_license_variants
from crawlsift.operators.skew import join_small_table

# Maps equivalent spellings to their canonical form. Applied as substring replacements on lowercased text.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Lines may start with comment markers. A copyright statement needs a symbol or year; "copyright notice" is license text.
_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_SIGN = r"(?:©|\(c\))"
_YEAR = r"(?:\d{4}|[<\[{](?:year|yyyy))"
_COPYRIGHT = (
    rf"(?:copyright[ \t:]*+(?:{_SIGN}|{_YEAR})|©|\(c\)[ \t]*+(?:copyright|{_YEAR}))"
)
# A copyright statement ends at a line break, before a word that starts the license terms, or at a period outside a name.
_STATEMENT_START_WORDS = (
    "all rights|distributed|licen[cs]ed|permission|redistribution|released|spdx|this"
)
_NAME_CONTINUATION = r"(?:and|et|inc|llc|ltd)\b|[&<(\d]"
_STATEMENT_END = rf"[ \t](?:{_STATEMENT_START_WORDS})\b|(?<![ .]\p{{L}})[.;][ \t]++(?!{_NAME_CONTINUATION})"
COPYRIGHT_STATEMENT = rf"{_COPYRIGHT}(?:(?!{_STATEMENT_END})[^\n])*+"
# Phrases that delimit the copyright holder's name, which may span up to three lines.
_BEFORE_NAME = "neither the name of|software is provided by|in no event shall".replace(
    " ", r"\W++"
)
_AFTER_NAME = "nor the names|as is|be liable".replace(" ", r"\W++")
_NAME = r"[^\n]{0,100}?"
_MORE_OF_NAME = r"(?:(\n)[^\n]{0,60}?)??"
HOLDER_NAME_PATTERN = rf"({_BEFORE_NAME}){_NAME}{_MORE_OF_NAME}{_MORE_OF_NAME}(\W{{1,20}}+(?:{_AFTER_NAME}))"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})\)|\d{1,2}\.(?=[ \t]++\p{L})"
_RIGHTS_RESERVED = "allrightsreserved"
# Prefix length used to prefilter runs of lines before hashing. Capped at the length of the shortest variant.
PREFIX_BYTES = 16
# Prefixes and lengths are embedded in the query plan as literals, at about 40 bytes per variant.
MAX_LICENSE_VARIANTS = 200_000


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``canonical_sha256``, ``text_license`` (full-text match), ``matches`` and ``licenses``.

    ``known_licenses`` has the columns ``license_id`` and ``text``, and defaults to :func:`load_standard_licenses`. Each
    match has a ``scope`` (text, paragraph, line, or lines for any other run of lines), the zero-based ``number`` of the
    segment or of the run's first line, and a ``license_id``; ``licenses`` lists the distinct ids. If several known
    licenses share a canonical form, the smallest id is used.

    Null and empty texts hash as the empty string and have no matches; long texts are not truncated. Rows are
    deduplicated on id (null-safe) and text. Other columns are ignored, and empty input produces no rows. Digests are
    shuffled instead of the text. Raises ``ValueError`` if the catalog has more than ``MAX_LICENSE_VARIANTS`` variants.
    """
    known_licenses = (
        load_standard_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    variants = known_licenses.select(
        "license_id",
        _to_canonical_text(_canonicalize_lines(text_or_empty()))
        .cast("binary")
        .alias("text"),
    )
    variants = stored(variants).filter(F.length("text") > 0)
    digests = stored(
        variants.groupBy(F.sha2("text", 256).alias("digest")).agg(
            F.min("license_id").alias("license_id")
        )
    )
    variant_count, prefix_bytes = variants.agg(
        F.count("*"), F.least(F.min(F.length("text")), F.lit(PREFIX_BYTES))
    ).first()
    if variant_count > MAX_LICENSE_VARIANTS:
        raise ValueError(
            f"The catalogue has {variant_count} wordings; scan for at most {MAX_LICENSE_VARIANTS} at a time"
        )
    prefix_rows = (
        variants.groupBy(F.hex(F.substring("text", 1, prefix_bytes)))
        .agg(F.collect_set(F.length("text")))
        .collect()
    )
    lengths_by_prefix = F.create_map(
        *(F.lit(value) for row in prefix_rows for value in row)
    ).cast("map<string,array<int>>")
    segments = docs.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), "text"
    )
    segments = segments.select(
        "doc_id",
        "text_hash",
        F.inline(_hash_segments(text_or_empty(), lengths_by_prefix, prefix_bytes)),
    )
    is_full_text = F.col("scope") == "text"
    is_match = F.col("license_id").isNotNull()
    return (
        join_small_table(segments, digests, ["digest"])
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
            F.max(F.when(is_full_text, F.col("license_id"))).alias("text_license"),
            F.sort_array(
                F.collect_set(
                    F.when(is_match, F.struct("scope", "number", "license_id"))
                )
            ).alias("matches"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
        )
        .drop("text_hash")
    )


def load_standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license variants as a DataFrame. Union additional rows to detect more licenses."""
    variants_json = json.dumps(
        [
            {"license_id": license_id, "text": text}
            for license_id, text in list_license_variants()
        ]
    )
    rows = F.from_json(
        F.lit(variants_json), "array<struct<license_id: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize the text, keeping only letters, digits and newlines."""
    lines = F.concat(F.lit("\n"), F.regexp_replace(F.lower(text), r"\r\n?", "\n"))
    lines = F.regexp_replace(
        lines, rf"\n{_LINE_PREFIX}(?:{COPYRIGHT_STATEMENT}|{_LIST_NUMBER})", "\n"
    )
    lines = bind_once(lines, _strip_holder_names)
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        lines = F.replace(lines, F.lit(spelling), F.lit(canonical))
    return F.regexp_replace(F.substr(lines, F.lit(2)), r"[^\p{L}\p{N}\n]+", "")


def _strip_holder_names(lines: Column) -> Column:
    """Remove holder names. Only licenses with a warranty disclaimer contain them, so other texts skip the regex."""
    return F.when(
        lines.contains("warrant"),
        F.regexp_replace(lines, HOLDER_NAME_PATTERN, "$1$2$3$4"),
    ).otherwise(lines)


def _to_canonical_text(lines: Column) -> Column:
    # "All rights reserved" before a license body, possibly after its title, is part of the copyright statement and is
    # removed. Anywhere else it is kept as a notice.
    return F.regexp_replace(
        F.replace(lines, F.lit("\n")), f"^(.{{0,60}}?){_RIGHTS_RESERVED}(?=.)", "$1"
    )


def _hash_segments(
    text: Column, lengths_by_prefix: Column, prefix_bytes: int
) -> Column:
    """Return digest structs for the full text, followed by its non-empty paragraphs, lines and candidate line runs."""

    def hash_segment(scope: str, lines: Column, index: Column) -> Column:
        digest = F.sha2(_to_canonical_text(lines), 256)
        return make_struct(
            scope=F.lit(scope),
            number=index,
            digest=digest,
            empty=~lines.rlike(r"[^\n]"),
        )

    def split_and_hash(scope: str, lines: Column, separator: str) -> Column:
        segments = F.transform(
            F.split(lines, separator),
            lambda segment, index: hash_segment(scope, segment, index),
        )
        return F.filter(segments, lambda segment: ~segment.empty)

    def hash_all_segments(lines: Column) -> Column:
        paragraphs = split_and_hash("paragraph", F.ltrim(lines, F.lit("\n")), "\n\n+")
        runs = bind_once(
            F.split(lines, "\n"),
            lambda line_array: _find_candidate_line_runs(
                line_array, lengths_by_prefix, prefix_bytes
            ),
        )
        return F.concat(
            F.array(hash_segment("text", lines, F.lit(0))),
            paragraphs,
            split_and_hash("line", lines, "\n"),
            runs,
        )

    return bind_once(_canonicalize_lines(text), hash_all_segments)


def _find_candidate_line_runs(
    lines: Column, lengths_by_prefix: Column, prefix_bytes: int
) -> Column:
    """Find and hash the runs of whole lines whose prefix and length match an entry in ``lengths_by_prefix``.

    Single lines, single paragraphs and the full text are excluded because they are hashed separately.
    """

    def mark_boundary(line: Column, index: Column) -> Column:
        """Return one marker per byte: P at the end of a paragraph, L at the end of any other line, otherwise a space."""
        return F.lpad(
            F.when(F.get(lines, index + 1) != "", "L").otherwise("P"),
            F.octet_length(line),
            " ",
        )

    def find_all_runs(text: Column) -> Column:
        def find_runs_from_line(line: Column, index: Column) -> Column:
            line_length = F.octet_length(
                F.when(
                    line.startswith(_RIGHTS_RESERVED), _to_canonical_text(line)
                ).otherwise(line)
            )
            start = text.ends[index] - line_length + 1

            def is_candidate_run(length: Column) -> Column:
                markers = F.substr(text.marks, start, length).cast("string")
                ends_line = (
                    F.substr(text.marks, start + length - 1, F.lit(1))
                    .cast("string")
                    .isin("L", "P")
                )
                is_paragraph = (
                    F.coalesce(F.get(lines, index - 1), F.lit("")) == ""
                ) & (F.instr(markers, "P") == length)
                return (
                    ends_line
                    & (length > line_length)
                    & (length < F.length(text.joined))
                    & ~is_paragraph
                )

            def hash_run(length: Column) -> Column:
                digest = F.sha2(F.substr(text.joined, start, length), 256)
                return make_struct(
                    scope=F.lit("lines"),
                    number=index,
                    digest=digest,
                    empty=F.lit(False),
                )

            candidate_lengths = F.try_element_at(
                lengths_by_prefix,
                F.hex(F.substr(text.joined, start, F.lit(prefix_bytes))),
            )
            return F.when(
                line_length > 0,
                F.transform(F.filter(candidate_lengths, is_candidate_run), hash_run),
            )

        return F.flatten(
            F.filter(
                F.transform(lines, find_runs_from_line), lambda runs: runs.isNotNull()
            )
        )

    joined, markers = (
        F.array_join(values, "").cast("binary")
        for values in (lines, F.transform(lines, mark_boundary))
    )
    end_offsets = cumulative_sum(F.transform(lines, lambda line: F.octet_length(line)))
    return bind_once(
        make_struct(joined=joined, marks=markers, ends=end_offsets), find_all_runs
    )
