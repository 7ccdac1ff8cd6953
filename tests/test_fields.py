"""Tests for HTML repair and field extraction, using synthetic, deliberately malformed pages."""

import random
import time
import tracemalloc
from itertools import product
from xml.etree.ElementTree import fromstring

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlsift.functions import markup
from crawlsift.functions.selections import LEADING_CELL, extract_plain_title
from crawlsift.operators import extract
from crawlsift.operators.fields import (
    Addresses,
    Entries,
    Markup,
    Rows,
    Values,
    read_fields,
)
from tests.brute_force.dom import parse_xml, select
from tests.compare import canonical, collect_rows

HTML_FRAGMENTS = [
    *(
        "<div>",
        '<div id="x">',
        "<DIV ID=&#120;>",
        "</div>",
        "<p class='a b'>",
        "</p>",
        "<ul>",
        "<li>",
        "</ul>",
        "<br>",
    ),
    *(
        "<a href=1>",
        "<a href='2' href=3 xmlns=u a:b>",
        "</a>",
        "<span/>",
        "<o:p>",
        "<html lang=en>",
        "</html>",
    ),
    *(
        "<script>",
        "</script>",
        "<title>",
        "<!--",
        "-->",
        "<!DOCTYPE x>",
        "<?pi?>",
        "<![CDATA[",
        "]]>",
    ),
    *(
        "text",
        " ",
        "\r\n",
        "&amp;",
        "&copy",
        "&#8;",
        "\x08",
        "<",
        ">",
        '"',
        "=",
        "-",
        "🎬",
    ),
]


@pytest.mark.parametrize(
    ("html", "repaired"),
    [
        ("<p>a<b>b<p>c", "<p>a<b>b</b></p><p>c</p>"),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul>",
            "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c",
            "<table><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></table>",
        ),
        ("a</font>b<BR>c", "ab<br />c"),
        ("<A HREF=/x/>y</a>", '<a href="/x/">y</a>'),
        (
            "<a title='1>2' title=3 href=\"?a&copy=1&amp;b\">",
            '<a title="1&gt;2" href="?a&amp;copy=1&amp;b" />',
        ),
        (
            '<script>"</p><a>&amp;"</script>',
            '<script>"&lt;/p&gt;&lt;a&gt;&amp;amp;"</script>',
        ),
        ("<!-- <a> -- x --->y", "<!-- <a> - - x - -->y"),
        ("&copy;\x08 1 < 2\r", "© 1 &lt; 2&#13;"),
        ('<p>cut<a href="/o', "<p>cut</p>"),
        ("x&#" + "9" * 5000, "x\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_repairs_malformed_html(html, repaired):
    assert "".join(markup.repair(html)) == f"<html>{repaired}</html>"


def test_well_formed_links_skip_attribute_parsing(monkeypatch):
    monkeypatch.setattr(markup, "_attributes", pytest.fail)
    links = "".join(
        f'<a href="/listed/{number}?day=1">posting</a>' for number in range(3)
    )
    fragments = markup.repair(links)
    assert (
        "".join(fragments) == f"<html>{links}</html>"
        and markup.for_java(fragments, ()) is fragments
    )


@pytest.mark.parametrize(
    "value",
    ["", "a/", "'", "&copy;", "a&b", "<", ">", "\t", "\r\n", "\x08", chr(0xFFFF), "🎬"],
)
def test_repair_ignores_extra_whitespace_in_tags(value):
    for tag, attribute in product(
        ("a", "A", "img", "o:p", "script"), ("href", "HREF", "xmlns", "xmlnsx")
    ):
        assert markup.repair(f'<{tag} {attribute}="{value}">x') == markup.repair(
            f'<{tag}  {attribute} = "{value}" >x'
        )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_repair_always_produces_well_formed_xml(html):
    assert fromstring("".join(markup.repair(html))).tag == "html"


def random_pages(spark):
    rng = random.Random(3)
    pages = [
        ("".join(rng.choices(HTML_FRAGMENTS[:17] * 3 + HTML_FRAGMENTS, k=40)),)
        for _ in range(400)
    ]
    return spark.createDataFrame(pages, "html string")


def test_prefiltered_extraction_matches_spark_xpath(spark):
    paths = [
        "//div/text()",
        "//div//text()",
        '//*[@id="x"]/div[2]/text()',
        "//div/ul//a/@href",
        "//@href",
        "//text()",
    ]
    paths += [
        "/html/@lang",
        "html/*/text()",
        "//p[@class='a b']/a[@href]/text()",
        "//*[@id='x']//@id",
        "//LI/text()",
    ]
    paths += [
        "//div[2]//a[1]/@href",
        "//div//div/text()",
        "//p/text() | //div/text()",
        "//li//@href | //p/a/@href",
    ]
    paths += [
        "//div[p|ul]/text()",
        "//*[not(self::li)]/@href",
        "(//ul | //p)/text()",
        "//node()[@id='x']/../@class",
    ]
    fields = {f"p{i}": path for i, path in enumerate(paths)}
    parsed_df = extract.normalize_html(random_pages(spark), **fields)
    rows = parsed_df.select(
        *(F.array(f"p{i}", F.xpath("xml", F.lit(path))) for i, path in enumerate(paths))
    ).collect()
    for path, results in zip(paths, zip(*rows)):
        assert [actual for actual, _ in results] == [
            expected for _, expected in results
        ], path


def test_prefilter_handles_illegal_characters_without_parsing_unrelated_pages(
    spark, tripwire
):
    pages = [(f'<p id="h\x08i{chr(0xFFFE)}ts">found',), (f"<p>\x08{tripwire}",)]
    records_df = extract.extract_records(
        spark.createDataFrame(pages, "html string"), {"hits": '//*[@id="hits"]/text()'}
    )
    assert collect_rows(records_df) == [(["found"],), ([],)]


def test_rows_and_markup_match_brute_force_on_nested_elements(spark):
    paths = ["//li", "//div", '//*[@id="x"]/p', "//a"]
    cells = ["text()", "a/@href", "@href", "*/text()"]
    row_fields = {
        f"rows{i}": Rows(path, {f"c{j}": cell for j, cell in enumerate(cells)})
        for i, path in enumerate(paths)
    }
    markup_fields = {f"markup{i}": Markup(path) for i, path in enumerate(paths)}
    for page in extract.normalize_html(
        random_pages(spark), **row_fields, **markup_fields
    ).collect():
        for i, path in enumerate(paths):
            nodes = select(parse_xml(page.xml), path)
            assert list(map(list, page[f"rows{i}"])) == [
                [select(node, cell) for cell in cells] for node in nodes
            ]
            assert [
                (canonical(fromstring(element.markup)), *element[1:])
                for element in page[f"markup{i}"]
            ] == [
                (
                    node.canonical(),
                    node.inner_text(),
                    sum(bool(child.tag) for child in node.children),
                )
                for node in nodes
            ]


def test_rows_under_unique_anchor_are_extracted_without_spans(spark, monkeypatch):
    monkeypatch.delattr(markup, "with_spans")
    pages_df = spark.createDataFrame(
        [('<ul id="hits"><li><a href=x></a><li><li><i>3</i>',)], "html string"
    )
    rows_df = extract.extract_rows(
        pages_df, '//*[@id="hits"]/li', {"href": "a/@href", "shown": "i/text()"}
    )
    assert collect_rows(rows_df) == [(1, "x", None), (2, None, None), (3, None, "3")]


@pytest.mark.parametrize("again", ["hits", "h&#105;ts", "hi\x08ts"])
def test_cells_stay_aligned_with_nested_duplicate_anchor_ids(spark, again):
    pages_df = spark.createDataFrame(
        [(f'<b id="hits"><i><b id="{again}"><i>inner</i></b>outer',)], "html string"
    )
    assert collect_rows(
        extract.extract_rows(pages_df, '//*[@id="hits"]/i', {"own": "text()"})
    ) == [(1, "outer"), (2, "inner")]


def test_plain_title_matches_first_title_of_repaired_page(spark):
    rng = random.Random(5)
    head_tags = [
        "<!DOCTYPE html>",
        "<HEAD>",
        "<meta a='>'>",
        '<meta a"b="c>',
        "<link a=",
        "<title></title>",
        "<title/>",
    ]

    def make_page():
        prefix = rng.choices(head_tags * 5 + HTML_FRAGMENTS, k=2)
        title = rng.choices(["é ", "\n", "x"] * 20 + HTML_FRAGMENTS, k=2)
        return "".join(
            [*prefix, "<Title>", *title, '</title>">--><title>second</title>']
        )

    parsed_df = read_fields(
        spark.createDataFrame([(make_page(),) for _ in range(2_000)], "html string"),
        {"t": "//title/text()"},
    )
    pairs = collect_rows(
        parsed_df.select(
            extract_plain_title(F.col("html")).alias("plain"), F.get("t", 0)
        ).filter("plain IS NOT NULL")
    )
    assert len(pairs) > 100 and [pair for pair in pairs if pair[0] != pair[1]] == []


def test_xpath_extraction_handles_pathological_pages(spark):
    prefixes = [
        "<b>" * 20_000,
        "<" + "x" * 5000 + " " + "y" * 5000 + ">",
        "</i>" * 50_000,
        "<!x>" * 50_000,
    ]
    pages = [
        (f'{prefix}<a href="/job/1"></a><a href="/about"></a>',) for prefix in prefixes
    ] + [("",), (None,)]
    fields = {"jobs": '//a[starts-with(@href, "/job")]/@href', "all": "//a/@href"}
    parsed_df = read_fields(spark.createDataFrame(pages, "html string"), fields)
    assert (
        collect_rows(parsed_df.drop("html"))
        == [(["/job/1"], ["/job/1", "/about"])] * len(prefixes) + [([], [])] * 2
    )


def test_extracts_all_matches_from_deeply_nested_pages(spark):
    def make_page_df(html):
        return spark.createDataFrame([(html,)], "html string")

    hrefs = [(f"/job/{number}",) for number in range(600)]
    row_path = '//*[@class="results_title"]'
    unclosed_fonts_df = make_page_df(
        "".join(
            f'<font><div class="results_title"><a href="{href}">x</a></div>'
            for [href] in hrefs
        )
    )
    assert (
        collect_rows(
            extract.select_values(
                unclosed_fonts_df, {"links": f"{row_path}/a/@href"}
            ).select("value")
        )
        == hrefs
    )
    unclosed_divs_df = make_page_df(
        "".join(
            f'<div class="results_title"><a href="{href}">x</a>' for [href] in hrefs
        )
    )
    assert (
        collect_rows(
            extract.extract_rows(
                unclosed_divs_df, row_path, {"href": "a/@href"}
            ).select("href")
        )
        == hrefs
    )

    fragment = '<span id="s">a<b>b</b></span>'
    nested_df = make_page_df("<div>" * 20_000 + fragment + "</div>" * 20_000)
    assert collect_rows(extract.select_markup(nested_df, {"span": "//div/span"})) == [
        ("span", 1, fragment, "ab", 1)
    ]
    assert collect_rows(
        extract.extract_records(nested_df, {"bold": "(//span[@id])[1]/b/text()"})
    ) == [(["b"],)]


@pytest.mark.parametrize(
    ("html", "path", "count"),
    [
        ("<li><ul>" + "<div>x</i><li></li>" * 20_000, "//div//div/text()", 19_999),
        ("<div><a>x</a></div>" * 16_000, "//div[9]/a/text()", 1),
    ],
    ids=["deep", "wide"],
)
def test_large_pages_are_parsed_within_time_limit(spark, html, path, count):
    def time_extraction(page, expected_count):
        start_time = time.perf_counter()
        pages_df = spark.createDataFrame([(page,)], "html string")
        assert (
            len(read_fields(pages_df, {"found": path}).first().found) == expected_count
        )
        return time.perf_counter() - start_time

    overhead = time_extraction("<div><a>", 0)
    assert time_extraction(html, count) - overhead < 3


@pytest.mark.parametrize("length", [900, 901, 2000])
def test_long_tag_and_attribute_names_are_preserved_and_selectable(spark, length):
    tag, attribute = "e" * length, "a" * length
    element = f'<{tag} {attribute}="1" {attribute}b="2">é</{tag}>'
    fields = {
        "value": f"//{tag}[last()]/@{attribute}",
        "whole": Markup(f"//{tag}"),
        "next": Markup("//i"),
    }
    page = extract.normalize_html(
        spark.createDataFrame([(f"{element}<i>x",)], "html string"), **fields
    ).first()
    assert page.xml == f"<html>{element}<i>x</i></html>"
    assert (page.value, page.whole[0].markup, page.next[0].markup) == (
        ["1"],
        element,
        "<i>x</i>",
    )


def test_extracts_from_element_with_thousands_of_attributes(spark):
    html = f"<a {' '.join(f'n{number}=é' for number in range(12_000))} href=last></a><i>x</i>"
    fields = {"href": "//a/@href", "i": Markup("//i")}
    page = read_fields(spark.createDataFrame([(html,)], "html string"), fields).first()
    assert (page.href, page.i[0].markup) == (["last"], "<i>x</i>")


def test_invalid_utf8_bytes_are_replaced(spark):
    pages_df = spark.range(1).select(
        F.concat(F.lit("<b>a"), F.unhex(F.lit("ff")).cast("string")).alias("html")
    )
    assert collect_rows(extract.extract_records(pages_df, {"bold": "//b/text()"})) == [
        (["a\N{REPLACEMENT CHARACTER}"],)
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Values("//a[@href"),
        lambda: Values("count(//a)"),
        lambda: Values("//a"),
        lambda: Values('//a[contains(@href, "job")]'),
        lambda: Values("//a/@href | //b[text()]"),
        lambda: Values("(//a/@href)[1]/.."),
        lambda: Values(""),
        lambda: Markup("//a/@href"),
        lambda: Rows("//li", {"href": "//a/@href"}),
        lambda: Rows("//li", {}),
        lambda: Rows("//dt", {"shown": "following-sibling::dd[1]/text()"}),
        lambda: Entries("//dt", {"shown": "//dd"}),
        lambda: Entries("//dt", {"shown": "//dd/text()"}, single="href"),
        lambda: Addresses("loose"),
    ],
)
def test_invalid_fields_are_rejected_at_construction(spark, make):
    with pytest.raises(ValueError):
        make()


def test_rows_stay_aligned_when_cells_are_missing(spark):
    html = "<li><a href=x></a><li><li><a href=z></a><i>3</i><i>4</i>"
    pages_df = spark.createDataFrame([(1, html)], "id int, html string")
    rows_df = extract.extract_rows(
        pages_df, "//li", {"href": "a/@href", "shown": "i/text()"}
    )
    assert collect_rows(rows_df) == [
        (1, 1, "x", None),
        (1, 2, None, None),
        (1, 3, "z", "3"),
    ]


def test_entries_without_wrapper_element_stay_aligned_when_cells_are_missing(spark):
    definition_items = "<dd><a href=a></a><dt> 2 <dd> <a href=b></a> <dd><a href=c></a><dt>4<dt> <dd><a href=e></a>"
    inline_links = "intro<a href=a></a> 1 <br>more<a href=b></a><a href=c></a>3"
    cells = {"href": "//dl//a/@href", "shown": "//dt/text()"}
    fields = {
        "terms": Entries("//dt", cells, single="href"),
        "merged": Entries("//dt", cells),
        "led": Entries(
            "//ul", {"href": "//ul/a/@href", "shown": "//ul/i/text()"}, LEADING_CELL
        ),
        "links": Entries("//p/a", {"href": "//p/a/@href", "shown": "//p/text()"}),
    }
    html = f"<dl>{definition_items}</dl><ul><i>1</i><a href=a></a><i>2</i><i>3</i><a href=c></a></ul><p>{inline_links}"
    page = read_fields(spark.createDataFrame([(html,)], "html string"), fields).first()
    assert page.terms == [
        (["a"], []),
        (["b"], ["2"]),
        (["c"], []),
        ([], ["4"]),
        (["e"], []),
    ]
    assert page.merged == [(["b", "c"], ["2"]), ([], ["4"]), (["e"], [])]
    assert page.links == [(["a"], ["1", "more"]), (["b"], []), (["c"], ["3"])]
    assert page.led == [(["a"], ["1"]), ([], ["2"]), (["c"], ["3"])]


def test_extract_links_returns_all_web_links_by_default(spark):
    html = "<a href='mailto:x'></a><a href='b?y&x#top'></a><a href='/b?x&y'></a>"
    pages_df = spark.createDataFrame(
        [("http://a.test/", html)], "url string, html string"
    )
    assert collect_rows(extract.extract_links(pages_df).select("link", "pos")) == [
        ("http://a.test/b?x&y", 2)
    ]
