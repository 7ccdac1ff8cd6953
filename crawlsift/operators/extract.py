"""Extract values, markup, regex matches, rows, records, links and email addresses from a table of pages.

Each operator takes rows with an ``html`` column and preserves the other columns. Operators with a ``current_only``
option can also take all usable fetches and return results only for the current page of each URL key.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.addresses import ADDRESS_REGEXES, extract_email_candidates
from crawlsift.functions.text import ColumnOrName, first_of, extract_matches
from crawlsift.functions.urls import absolute_url, url_key
from crawlsift.operators.fields import Document, Field, Markup, Rows, read_fields
from crawlsift.operators.pages import current_pages
from crawlsift.operators.skew import narrow_to

ALL_LINKS = "//a/@href"


class Extraction(NamedTuple):
    """A regular expression to apply to each node selected by an XPath."""

    path: str
    pattern: str
    group: int = 0


def normalize_html(pages: DataFrame, **fields: Field | str) -> DataFrame:
    """Add an ``xml`` column with the page as well-formed XML for Spark's ``xpath`` functions. Nulls are preserved.

    Any additional ``fields`` are extracted without parsing the page again.
    """
    return read_fields(pages, {"xml": Document(), **fields})


def extract_records(
    pages: DataFrame, fields: Mapping[str, Field | str], *, current_only: bool = False
) -> DataFrame:
    """Return one record per page, replacing ``html`` with an array column for each field."""
    records = read_fields(pages, fields).drop("html")
    return current_pages(records) if current_only else records


def extract_from(
    selected_pages: DataFrame, fetches: DataFrame, fields: Mapping[str, Field | str]
) -> DataFrame:
    """Join extracted fields onto materialized rows by ``page_id``, parsing only the referenced fetches."""
    matching_fetches = narrow_to(
        fetches.select("page_id", "html"), selected_pages, ["page_id"]
    )
    return selected_pages.join(
        extract_records(matching_fetches, fields).dropDuplicates(["page_id"]), "page_id"
    )


def select_values(
    pages: DataFrame, paths: Mapping[str, str], *, current_only: bool = False
) -> DataFrame:
    """Return one row per attribute value or text node selected by a named XPath: ``field``, ``pos`` and ``value``."""
    records = extract_records(pages, paths, current_only=current_only)
    return _unpivot_lists(records, {name: F.col(name) for name in paths})


def select_markup(
    pages: DataFrame, paths: Mapping[str, str], *, current_only: bool = False
) -> DataFrame:
    """Return one row per selected element: ``field``, ``pos``, ``markup``, ``inner_text`` and ``child_count``."""
    records = extract_records(
        pages,
        {name: Markup(path) for name, path in paths.items()},
        current_only=current_only,
    )
    return (
        _unpivot_lists(records, {name: F.col(name) for name in paths})
        .select("*", "value.*")
        .drop("value")
    )


def select_matches(
    pages: DataFrame,
    extractions: Mapping[str, Extraction],
    *,
    current_only: bool = False,
) -> DataFrame:
    """Return one row per regex match of each named extraction: ``field``, ``pos`` and ``value``."""
    paths = {name: extraction.path for name, extraction in extractions.items()}
    records = extract_records(pages, paths, current_only=current_only)
    return _unpivot_lists(
        records,
        {
            name: extract_matches(name, pattern, group)
            for name, (_, pattern, group) in extractions.items()
        },
    )


def select_fallback(
    pages: DataFrame,
    output_col: str,
    paths: Sequence[str],
    pattern: str,
    *,
    current_only: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the first match of ``pattern``, trying each XPath in order, or null if none match."""
    candidates = {f"_choice{index}": path for index, path in enumerate(paths)}
    records = extract_records(pages, candidates, current_only=current_only)
    return records.withColumn(
        output_col, first_match_among(list(candidates), pattern)
    ).drop(*candidates)


def first_match_among(text_arrays: Sequence[ColumnOrName], pattern: str) -> Column:
    """Return the first match of ``pattern``, searching the string arrays in order."""
    return first_of(extract_matches(F.concat(*text_arrays), pattern))


def extract_rows(
    pages: DataFrame,
    row_path: str,
    cells: Mapping[str, str],
    *,
    current_only: bool = False,
) -> DataFrame:
    """Return one row per element matching ``row_path``, with its ``pos`` and the first result of each cell's XPath.

    Cell paths are evaluated within their row element, so a missing cell is null and does not misalign other rows.
    """
    records = extract_records(
        pages, {"_rows": Rows(row_path, cells)}, current_only=current_only
    )
    return explode_rows(records, "_rows").withColumns(
        {name: first_of(name) for name in cells}
    )


def explode_rows(pages: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into rows, with a 1-based ``pos`` column."""
    return (
        _explode_with_position(pages, array_col, "_row")
        .select("*", "_row.*")
        .drop("_row")
    )


def extract_links(
    pages: DataFrame, allow: Sequence[str] = (), *, current_only: bool = False
) -> DataFrame:
    """Return each page's HTTP(S) links that match any ``allow`` pattern, or all of them if ``allow`` is empty.

    ``link`` is the URL key of the resolved link, deduplicated per page. ``pos`` is the position of its first occurrence.
    """
    records = extract_records(pages, {"_hrefs": ALL_LINKS}, current_only=current_only)
    resolved = F.transform("_hrefs", lambda href: absolute_url("url", href))
    links = _explode_with_position(
        records.withColumn("_hrefs", F.transform(resolved, url_key)), "_hrefs", "link"
    )
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow)
    allowed = links.filter(
        F.col("link").rlike(r"\Ahttps?://") & F.col("link").rlike(allow_regex)
    )
    return allowed.groupBy(*(name for name in allowed.columns if name != "pos")).agg(
        F.min("pos").alias("pos")
    )


def extract_emails(
    df: DataFrame, text: ColumnOrName, patterns: Sequence[str] = ("alpha",)
) -> DataFrame:
    """Return one row per email address that each named pattern matches in ``text``: ``pattern``, ``pos`` and ``email``.

    For raw markup, pass ``searchable_markup("html")`` as the text.
    """
    matches = {
        name: F.regexp_extract_all("_words", F.lit(ADDRESS_REGEXES[name]), 0)
        for name in patterns
    }
    return _unpivot_lists(
        df.withColumn("_words", extract_email_candidates(text)),
        matches,
        "pattern",
        "email",
    ).drop("_words")


def _unpivot_lists(
    df: DataFrame,
    arrays: Mapping[str, Column],
    label_col: str = "field",
    value_col: str = "value",
) -> DataFrame:
    labelled = [
        F.struct(F.lit(name).alias(label_col), values.alias("_values"))
        for name, values in arrays.items()
    ]
    passthrough_cols = [name for name in df.columns if name not in arrays]
    return _explode_with_position(
        df.select(*passthrough_cols, F.inline(F.array(*labelled))), "_values", value_col
    )


def _explode_with_position(
    df: DataFrame, array_col: str, element_col: str
) -> DataFrame:
    # Use posexplode_outer so the optimizer does not infer a non-empty filter, which would evaluate the array again.
    passthrough_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *passthrough_cols, F.posexplode_outer(array_col).alias("pos", element_col)
    )
    return exploded.filter(F.col("pos").isNotNull()).withColumn("pos", F.col("pos") + 1)
