"""Compare a DataFrame with expected rows, ignoring row order and differences in markup serialization."""

from collections import Counter
from pathlib import Path
from xml.etree.ElementTree import fromstring

import duckdb


def canonical(element):
    content = [element.text]
    for child in element:
        content += [canonical(child), child.tail]
    return (
        element.tag,
        tuple(sorted(element.attrib.items())),
        tuple(part for part in content if part),
    )


def _normalize_markup(markup):
    return (
        canonical(fromstring(markup))
        if isinstance(markup, str) and markup.startswith("<")
        else markup
    )


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 7) if isinstance(value, float) else value


_COLUMN_NORMALIZERS = {
    "markup": _normalize_markup,
    "jurisdictiontype": lambda fragments: fragments
    and [_normalize_markup(fragment) for fragment in fragments],
    "xml": lambda xml: _normalize_markup(xml)[2] if isinstance(xml, str) else xml,
}


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows(df, expected):
    normalizers = [
        _COLUMN_NORMALIZERS.get(name, lambda value: value) for name in df.columns
    ]

    def count_rows(rows):
        return Counter(
            _normalize_value(
                [fn(value) for fn, value in zip(normalizers, row, strict=True)]
            )
            for row in rows
        )

    actual_counts = count_rows(collect_rows(df))
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} too many: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def assert_one_row_per_key(df, allowed_rows):
    """Assert that the DataFrame has exactly one allowed row per key, where the key is every column but the last."""
    rows = collect_rows(df)
    assert set(rows) <= allowed_rows
    assert Counter(row[:-1] for row in rows) == Counter(
        {row[:-1] for row in allowed_rows}
    )


def assert_matches_sql(df, query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(query)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())
