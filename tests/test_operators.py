"""Unit tests for edge cases of individual operators. All values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crawlsift.functions import parse_date
from crawlsift.layouts import DATE_STYLES, INLINE_BOARD
from crawlsift.operators import filters, links, pages, paginate, pairs
from tests.compare import assert_rows


def test_filters_accept_python_lists_as_allowlists_and_blocklists(spark):
    urls_df = spark.createDataFrame(
        [("http://a.example.org/",), ("http://example.org.test/",), (None,)],
        "url string",
    )
    assert_rows(
        filters.filter_domains(urls_df, ["example.org"]),
        [("http://a.example.org/", "a.example.org")],
    )
    assert (
        filters.exclude_values(urls_df, "url", ["http://a.example.org/"]).count() == 2
    )
    assert filters.exclude_values(urls_df, "url", []).count() == 3


@pytest.mark.parametrize(
    ("compare", "kept"), [("text", 1), ("date", 2), ("month_day", 3)]
)
def test_filter_on_date_comparison_modes(spark, compare, kept):
    rows = [("01/05/2024",), ("1/5/2024",), ("1/5/2023",), ("5/1/2024",), (None,)]
    dates_df = spark.createDataFrame(rows, "shown string")
    target_date = F.lit(date(2024, 1, 5))
    assert_rows(
        filters.filter_on_date(
            dates_df, "shown", DATE_STYLES[INLINE_BOARD], target_date, compare
        ),
        rows[:kept],
    )


def test_routes_rows_by_count_and_date(spark):
    count_cases = [(None, "empty"), (0, "inline"), (100, "inline"), (101, "paged")]
    assert_rows(
        filters.route_by_count(
            spark.createDataFrame(count_cases, "total int, route string"), "total"
        ),
        count_cases,
    )
    date_cases = [
        ("Feb 29", "match"),
        ("Feb 28", "other_day"),
        ("29 févr.", "unparsed"),
    ]
    dates_df = spark.createDataFrame([row[:1] for row in date_cases], "shown string")
    assert_rows(
        filters.route_by_date(
            dates_df, parse_date("shown", "MMM d"), F.lit(date(2024, 2, 29))
        ),
        date_cases,
    )


def test_pagination_offsets_are_less_than_total(spark):
    searches_df = spark.createDataFrame(
        [("/s", total) for total in (0, 200, 201, None)], "url string, total int"
    )
    offsets_df = paginate.paginate_offset(
        searches_df, "total", "{search}?s={offset}", {"search": F.col("url")}
    )
    expected = [
        (200, "/s"),
        (200, "/s?s=100"),
        (201, "/s"),
        (201, "/s?s=100"),
        (201, "/s?s=200"),
    ]
    assert_rows(offsets_df.select("total", "url"), expected)


def test_zip_truncates_to_shorter_array_and_deduplication_keeps_last_value(spark):
    rows = [
        (1, ["a", "b", "a", "c"], ["x", "y", "z"]),
        (2, ["a"], []),
        (3, None, ["x"]),
    ]
    results_df = spark.createDataFrame(
        rows, "page int, href array<string>, shown array<string>"
    )
    deduplicated_df = pairs.last_per_key(
        pairs.zip_columns(results_df, "href", "shown"), "href", within=["page"]
    )
    assert_rows(deduplicated_df, [(1, "a", 3, "z", 2), (1, "b", 2, "y", 1)])


def test_merge_requests_deduplicates_by_site_and_url_key(spark):
    schema = "site_id int, url_key string, branch string"
    inline_df = spark.createDataFrame([(1, "/a", "inline")] * 2, schema)
    paged_df = spark.createDataFrame([(1, "/a", "paged"), (2, "/a", "paged")], schema)
    assert_rows(
        links.merge_requests(inline_df, paged_df),
        [(1, "/a", ["inline", "paged"]), (2, "/a", ["paged"])],
    )


def test_page_version_is_valid_until_higher_page_id_is_fetched(spark):
    fetch_days = {1: 1, 4: 9, 3: 12, 7: 14, 9: 25}
    fetches = [
        ("/a", page_id, datetime(2024, 2, day)) for page_id, day in fetch_days.items()
    ]
    fetches_df = spark.createDataFrame(
        fetches, "url_key string, page_id int, fetched_at timestamp_ntz"
    )
    versions_df = pages.page_versions(fetches_df, date(2024, 2, 10), date(2024, 2, 20))
    assert_rows(
        versions_df.selectExpr("page_id", "day(valid_from)", "day(valid_to)"),
        [(4, 10, 13), (7, 14, 20)],
    )
