"""Tests for column expressions. All email addresses and URLs are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from crawlsift import functions as fn
from crawlsift.functions.addresses import ADDRESS_PATTERNS
from crawlsift.functions.dates import (
    get_anniversary_dates,
    to_epoch_micros,
    to_time_bucket,
)
from tests.brute_force import terms


def random_texts(fragments, count, fragment_limit):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def test_absolute_url_matches_rfc_3986_examples(evaluate):
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
        None: None,
    }
    assert evaluate(
        fn.absolute_url(F.lit("http://a/b/c/d;p?q"), "a"), examples
    ) == list(examples.values())


def test_absolute_url_matches_brute_force_on_malformed_urls(evaluate):
    fragments = [
        "http:",
        "//",
        "/",
        "/",
        ".",
        "..",
        "a",
        "b c",
        "?",
        "#",
        ":",
        "\n",
        "$1",
        "\\",
        "é",
        "\xa0",
    ]
    base_urls = random_texts(fragments, 90, 7) + [
        "http://" + text for text in random_texts(fragments, 30, 6)
    ]
    cases = list(product(base_urls, random_texts(fragments, 150, 7)))
    assert evaluate(fn.absolute_url("a", "b"), cases) == [
        terms.resolve(*case) for case in cases
    ]


def test_url_key_and_host_match_brute_force_on_random_urls(evaluate):
    fragments = [
        "?",
        "&",
        "#",
        "a=1",
        "B",
        "é",
        "🎬",
        "ｚ",
        "/",
        "@",
        ":",
        "80",
        "[::1]",
        ".",
        "\n",
    ]
    urls = [
        scheme + suffix
        for scheme in ("http://", "", "1x://")
        for suffix in random_texts(fragments, 1500, 8)
    ]
    assert evaluate(fn.url_key("a"), urls) == [terms.url_key(url) for url in urls]
    assert evaluate(fn.url_host("a"), urls) == [terms.host(url) for url in urls]


def test_host_in_domains_matches_only_domain_and_subdomains(evaluate):
    hosts = ["example.org", "a.example.org", "notexample.org", "example.org.test", None]
    is_allowed = fn.host_in_domains("a", F.array(F.lit(None), F.lit("Example.org")))
    assert evaluate(is_allowed, hosts) == [True, True, False, False, False]


def test_reply_url_uses_link_host(evaluate):
    hrefs = ["/tlg/1.html", "http://south.example.org/tlg/2.en.html", "mailto:x"]
    expected = [
        "http://north.example.org/reply/1",
        "http://south.example.org/reply/2",
        None,
    ]
    assert (
        evaluate(fn.reply_url(F.lit("http://north.example.org/search"), "a"), hrefs)
        == expected
    )


def test_url_templates_are_filled_and_only_spaces_are_encoded(evaluate):
    url = fn.format_url(
        "/{1}?q={word}&n={0}", F.lit(7), "a", word=fn.encode_keyword("a", "%20")
    )
    assert evaluate(url, ["a b&é", None]) == ["/a b&é?q=a%20b&é&n=7", None]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("alpha", ["ann@example.com", "1@x.exampl"]),
        ("alnum", ["ann@example.com", "1@x.exampl", "b@s9.test"]),
        (
            "full",
            ["jo.ann@example.com", "a-1@x.example.org", "b@s9.test", "c@my-co.test"],
        ),
    ],
)
def test_find_addresses_returns_expected_matches_per_pattern(
    evaluate, pattern, expected
):
    text = "jo.ann@example.com, a-1@x.example.org, b@s9.test or c@my-co.test"
    assert evaluate(fn.find_addresses("a", pattern), [text]) == [expected]


@pytest.mark.parametrize("pattern", ADDRESS_PATTERNS)
def test_find_addresses_matches_brute_force_on_html_entities(evaluate, pattern):
    literals = [
        "a",
        "bc",
        "Test",
        "9",
        "_",
        "-",
        "+",
        ".",
        ".",
        "@",
        "@",
        " ",
        "é",
        ";",
        "&",
        "#",
        "x@y.zz",
    ]
    entities = [
        "&#64;",
        "&#x40",
        "&#0000046",
        "&commat;",
        "&period;",
        "&fjlig;",
        "&amp;",
        "&amp",
        "&notin;",
        "&not",
    ]
    edge_cases = [
        "&#8;",
        "&#12;",
        "&#0;",
        "&#127;",
        "&#xFFFE;",
        "&#x1FFFF;",
        "&#99999999999;",
        "&#x;",
        "&#x123456789abcdef01",
    ]
    texts = random_texts(literals * 3 + entities + edge_cases, 20_000, 14)
    actual = evaluate(fn.find_addresses(fn.searchable_markup("a"), pattern), texts)
    assert actual == [terms.addresses(text, pattern) for text in texts]


@pytest.mark.parametrize("pattern", ADDRESS_PATTERNS)
def test_finds_addresses_after_very_long_tokens(evaluate, pattern):
    tokens = [
        "x" * 1_000_000 + "@",
        "a@" + "1." * 300_000,
        "a@" * 200_000,
        "&#64" * 50_000,
    ]
    actual = evaluate(
        fn.find_addresses(fn.searchable_markup("a"), pattern),
        [f"{token}!end@one.test" for token in tokens],
    )
    assert actual == [["end@one.test"]] * len(tokens)


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        (
            "M/d/yyyy",
            {
                "1/5/2024": date(2024, 1, 5),
                "01/05/2024": date(2024, 1, 5),
                "2/30/2024": None,
            },
        ),
        (
            "yyyy-M-d",
            {"2024-2-29": date(2024, 2, 29), "2023-2-29": None, "0000-1-1": None},
        ),
        (
            "d-MMM-yyyy",
            {
                "5-FEB-2024": date(2024, 2, 5),
                "005-Feb-2024": None,
                "5-Fev-2024": None,
                "5-Feb-24": None,
            },
        ),
        (
            "MMM d",
            {
                "Feb 29": date(2000, 2, 29),
                "February 2": None,
                "Feb 2\n": None,
                "": None,
                None: None,
            },
        ),
    ],
)
def test_parse_date_accepts_optional_zero_padding(evaluate, pattern, cases):
    assert evaluate(fn.parse_date("a", pattern), cases) == list(cases.values())


def test_labelled_value_requires_non_digit_after_colon(evaluate):
    texts = ["Posted: 05-Jan-2024", "Posted:\xa05-Jan", "Posted:05-Jan-2024", ": x"]
    assert evaluate(fn.labelled_value("a"), texts) == [
        "05-Jan-2024",
        "5-Jan",
        None,
        None,
    ]


def test_target_date_subtracts_days_back(evaluate):
    assert evaluate(
        fn.format_date(fn.target_date(date(2024, 3, 1), 2), "dd-MMM-yyyy"), [""]
    ) == ["28-Feb-2024"]
    assert evaluate(
        F.datediff(F.current_date(), fn.target_date(days_back=3)), [""]
    ) == [3]


def test_leap_day_anniversaries_skip_non_leap_years(evaluate):
    anniversaries = get_anniversary_dates(
        F.to_date("a"), F.lit(date(2023, 3, 1)), F.lit(date(2025, 3, 1))
    )
    expected = [[date(2024, 2, 29)], [date(2024, 2, 28), date(2025, 2, 28)], []]
    assert evaluate(anniversaries, ["2000-02-29", "2000-02-28", None]) == expected


def test_timestamp_arithmetic_ignores_session_time_zone(evaluate, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        datetime(2024, 3, 10, 2, 29, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59),
    ]
    texts = [str(ts) for ts in timestamps]
    timestamp_col = F.col("a").cast("timestamp_ntz")
    for bucket_size in (timedelta(microseconds=1), timedelta(minutes=30)):
        expected_buckets = [
            (ts - datetime(1970, 1, 1)) // bucket_size for ts in timestamps
        ]
        assert (
            evaluate(to_time_bucket(timestamp_col, bucket_size), texts)
            == expected_buckets
        )
    assert evaluate(to_epoch_micros(timestamp_col), texts[2:]) == [-60_000_000]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        ("total", {" 12\xa0|7": 12, "1,200": None, "1234567890": None, "-1": None}),
        ("last", {"Page 1|of 3 »": 3, "Page 1 of 3 Next": None, "": None}),
        ("range", {"101 - 200": 100, "1|5 of 9": 5, "9 - 2": 0, "7": 0}),
    ],
)
def test_pager_count_parses_pagination_text(evaluate, kind, cases):
    assert evaluate(fn.pager_count(F.split("a", r"\|"), kind), cases) == list(
        cases.values()
    )
