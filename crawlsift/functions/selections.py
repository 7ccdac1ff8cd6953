"""Column expressions that extract values, elements and rows from repaired pages with Spark's ``xpath`` function.

``xpath`` returns attribute values and text nodes in document order, and a null for each element. In the union of a
listing's rows and one of their cells, the nulls therefore mark the row boundaries, so a page is parsed once per cell
regardless of its row count. In a *spanned* document, each element is annotated with its byte range in the plain one.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.markup import (
    ILLEGAL_CHARACTER,
    TAG_BODY_PATTERN,
    SPAN,
    shorten_long_names,
)
from crawlsift.functions.text import trim_and_drop_blanks, evaluate_once

LEADING_CELL = "*"
# Safe as delimiters because neither character is legal in XML.
_ELEMENT, _END_OF_VALUE = "\x1e", "\x1f"
# XML escapes used in repaired text. The ampersand must be unescaped last.
_XML_UNESCAPES = {"&lt;": "<", "&gt;": ">", "&#13;": "\r", "&amp;": "&"}
_TAG_OR_COMMENT = r"(?s)<!--.*?-->|<[^>]*+>"
# Sorts the start of an entry before any cells at the same offset.
_START_MARKER = -1
# Matches a title with no preceding markup that could hide it and no content that repair would change.
_PLAIN_TITLE = (
    rf"\A(?:[^<]*+<(?i:!doctype[^>]*+|(?:html|head|meta|link|base)(?=[\s/>]){TAG_BODY_PATTERN})>)*+"
    rf"[^<]*+<(?i:title)>([^<&\r\x{{FFFD}}{ILLEGAL_CHARACTER[1:-1]}]++)</(?i:title)>"
)


def join_xpath(base_path: str, relative_path: str) -> str:
    """Append a relative XPath to a base path, parenthesizing the base if it is a union."""
    return (
        f"({base_path})/{relative_path}"
        if "|" in base_path
        else f"{base_path}/{relative_path}"
    )


def extract_values(xml: Column, path: str) -> Column:
    """Return the attribute values or text nodes matching an XPath."""
    return F.xpath(xml, F.lit(shorten_long_names(path)))


def extract_plain_title(html: Column) -> Column:
    """The first ``//title/text()`` of raw markup, where that is certain without a repair. Otherwise null."""
    return F.nullif(F.regexp_extract(html, _PLAIN_TITLE, 1), F.lit(""))


def extract_markup(xml: Column, spanned: Column, path: str) -> Column:
    """Return the ``markup``, ``inner_text`` and ``child_count`` of each element matching an XPath."""

    def build_element_struct(markup: Column) -> Column:
        text = F.regexp_replace(markup, _TAG_OR_COMMENT, "")
        for entity, character in _XML_UNESCAPES.items():
            text = F.replace(text, F.lit(entity), F.lit(character))
        return F.struct(
            markup.alias("markup"),
            text.alias("inner_text"),
            _count_children(markup).alias("child_count"),
        )

    def extract_elements(xml_bytes: Column) -> Column:
        fragments = F.transform(
            extract_values(spanned, join_xpath(path, f"@{SPAN}")),
            lambda span: _extract_fragment(xml_bytes, span),
        )
        return F.transform(fragments, build_element_struct)

    return evaluate_once(xml.cast("binary"), extract_elements)


def extract_rows(
    xml: Column, spanned: Column, path: str, cells: Mapping[str, str]
) -> Column:
    """Return one struct per element matching ``path``, holding the values at each cell's relative path.

    ``spanned`` may be null for a page with no nested rows.
    """
    first_path, *other_paths = (join_xpath(path, cell) for cell in cells.values())

    def extract_all_rows(rows: Column) -> Column:
        cell_arrays = [
            F.transform(rows, _drop_first),
            *(_group_values_by_element(xml, path, cell) for cell in other_paths),
        ]
        return F.arrays_zip(*cell_arrays).cast(_build_rows_schema(cells))

    def extract_single_row(span: Column) -> Column:
        row = _extract_fragment(xml.cast("binary"), span)
        return F.struct(
            *(
                extract_values(row, f"/*/{cell}").alias(name)
                for name, cell in cells.items()
            )
        )

    def extract_spanned_rows(rows: Column) -> Column:
        # With nested rows, document order alone cannot determine which row a value belongs to.
        overlaps = F.filter(
            rows, lambda row, i: _span_start(row[0]) < _span_end(F.get(rows, i - 1)[0])
        )
        row_by_row = F.transform(rows, lambda row: extract_single_row(row[0]))
        return F.when(F.size(overlaps) == 0, extract_all_rows(rows)).otherwise(
            row_by_row
        )

    flat_rows = F.arrays_zip(
        *(
            _group_values_by_element(xml, path, cell)
            for cell in (first_path, *other_paths)
        )
    ).cast(_build_rows_schema(cells))
    return F.when(spanned.isNull(), flat_rows).otherwise(
        evaluate_once(
            _group_values_with_spans(spanned, path, first_path), extract_spanned_rows
        )
    )


def extract_entries(
    spanned: Column, start_path: str, cells: Mapping[str, str], one_per_row: str | None
) -> Column:
    """Split a page into entries at each ``start_path`` match and return a struct of cell values per entry.

    Values are trimmed and blanks dropped. A repeated element of the ``one_per_row`` cell also starts a new entry.
    """

    def build_item(offset: Column, cell_index: int, values: Column) -> Column:
        return F.struct(
            offset.alias("place"),
            F.lit(cell_index).alias("cell"),
            values.cast("array<string>").alias("values"),
        )

    def extract_cell_items(cell_index: int, path: str) -> Column:
        groups = _group_values_with_spans(
            spanned, f"{start_path} | {join_xpath(path, '..')}", path
        )
        items = F.transform(
            groups,
            lambda element: build_item(
                _span_start(element[0]),
                cell_index,
                trim_and_drop_blanks(_drop_first(element)),
            ),
        )
        return F.filter(items, lambda item: F.size(item["values"]) > 0)

    def add_implicit_starts(items: Column) -> Column:
        def find_missing_starts(markers: Column) -> Column:
            return F.filter(
                markers,
                lambda marker, i: ~_is_start_marker(marker)
                & ~_is_start_marker(F.get(markers, i - 1)),
            )

        leading_cell = F.get(
            F.filter(items, lambda item: ~_is_start_marker(item)), 0
        ).cell
        boundary_cell = (
            leading_cell
            if one_per_row == LEADING_CELL
            else F.lit(list(cells).index(one_per_row))
        )
        markers = evaluate_once(
            boundary_cell,
            lambda cell_index: F.filter(
                items, lambda item: _is_start_marker(item) | (item.cell == cell_index)
            ),
        )
        implicit_starts = F.transform(
            evaluate_once(markers, find_missing_starts),
            lambda marker: build_item(marker.place, _START_MARKER, F.array()),
        )
        return F.sort_array(F.concat(items, implicit_starts))

    def group_into_entries(items: Column) -> Column:
        def build_entry(start: Column, end: Column) -> Column:
            def collect_cell_values(cell_index: int) -> Column:
                indices = F.filter(
                    F.sequence(start, end - 1), lambda i: items[i].cell == cell_index
                )
                return F.flatten(F.transform(indices, lambda i: items[i]["values"]))

            return F.struct(
                *(
                    collect_cell_values(cell_index).alias(name)
                    for cell_index, name in enumerate(cells)
                )
            )

        def split_at(start_indices: Column) -> Column:
            return F.transform(
                start_indices,
                lambda start, i: build_entry(
                    start, F.coalesce(F.get(start_indices, i + 1), F.size(items))
                ),
            )

        return evaluate_once(
            F.array_compact(
                F.transform(items, lambda item, i: F.when(_is_start_marker(item), i))
            ),
            split_at,
        )

    spans = extract_values(spanned, join_xpath(start_path, f"@{SPAN}"))
    start_markers = F.transform(
        spans, lambda span: build_item(_span_start(span), _START_MARKER, F.array())
    )
    sorted_items = F.sort_array(
        F.concat(
            start_markers,
            *(extract_cell_items(*cell) for cell in enumerate(cells.values())),
        )
    )
    return evaluate_once(
        (
            evaluate_once(sorted_items, add_implicit_starts)
            if one_per_row
            else sorted_items
        ),
        group_into_entries,
    )


def _group_values_by_element(xml: Column, element_path: str, values: str) -> Column:
    """Return, for each matching element, the values between its start and the start of the next match."""
    joined = F.array_join(
        F.array_append(extract_values(xml, f"{element_path} | {values}"), ""),
        _END_OF_VALUE,
        _ELEMENT,
    )
    groups = F.regexp_extract_all(
        joined, F.lit(f"{_ELEMENT}{_END_OF_VALUE}([^{_ELEMENT}]*+)")
    )
    return F.transform(
        groups,
        lambda group: F.regexp_extract_all(
            group, F.lit(f"([^{_END_OF_VALUE}]*+){_END_OF_VALUE}")
        ),
    )


def _group_values_with_spans(spanned: Column, element_path: str, values: str) -> Column:
    """Group values by element, each led by its span. Relies on Java sorting attributes by name, uppercase first."""
    return _group_values_by_element(
        spanned, element_path, f"{join_xpath(element_path, f'@{SPAN}')} | {values}"
    )


def _count_children(markup: Column) -> Column:
    def update_depth_and_count(acc: Column, tag: Column) -> Column:
        is_start_tag = tag.rlike("^<[^/!]")
        depth = acc[0] + is_start_tag.cast("int") - tag.rlike(r"^</|/>\z").cast("int")
        return F.array(depth, acc[1] + (is_start_tag & (acc[0] == 1)).cast("int"))

    tags = F.regexp_extract_all(markup, F.lit(_TAG_OR_COMMENT), 0)
    return F.aggregate(tags, F.lit([0, 0]), update_depth_and_count)[1]


def _is_start_marker(item: Column) -> Column:
    return item.cell.eqNullSafe(_START_MARKER)


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _span_start(span: Column) -> Column:
    return F.substring_index(span, " ", 1).cast("int")


def _span_end(span: Column) -> Column:
    return _span_start(span) + F.substring_index(span, " ", -1).cast("int")


def _extract_fragment(xml_bytes: Column, span: Column) -> Column:
    return F.substr(
        xml_bytes, _span_start(span), _span_end(span) - _span_start(span)
    ).cast("string")


def _build_rows_schema(cells: Mapping[str, str]) -> str:
    return f"array<struct<{', '.join(f'`{name}`: array<string>' for name in cells)}>>"
