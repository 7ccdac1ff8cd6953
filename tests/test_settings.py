"""Tests for per-layout and per-site overrides of XPaths and URL templates. All pages are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from crawlsift import Classifieds, Days, Directory, Entries, InlineBoard, Rows, Values
from crawlsift.plans.runs import CONTACT_JOBS, read_crawl
from crawlsift.plans.site_paths import own_fields
from crawlsift.queries import jobs
from tests import made_up
from tests.compare import assert_rows
from tests.made_up import make_fetch_row

DAY = Days.only(date(2024, 2, 28))
SITES = made_up.EdgeCaseCrawl.SITES


def make_crawl_inputs(tables_of, site_id, pages):
    """Build crawl inputs from a URL-to-HTML mapping, using the first URL as the start URL."""
    fetches = [
        make_fetch_row(page_id, url, html, site_id)
        for page_id, (url, html) in enumerate(pages.items())
    ]
    start_urls = [(site_id, fetches[0][2])]
    return tables_of(
        crawl_sites=SITES,
        keywords=[("grip",)],
        start_urls=start_urls,
        crawl_pages=fetches,
    ).crawl_inputs


def test_directory_supports_custom_detail_url_and_site_xpath(tables_of):
    pages = {
        "http://offices.test/": made_up.link("/office?id=1"),
        "http://offices.test/office?id=1": "<h1>Parks",
    }
    job = replace(Directory(), detail_url="/office?id")
    crawl = read_crawl(
        make_crawl_inputs(tables_of, 6, pages),
        [InlineBoard(), job],
        DAY,
        {6: {"agency": "//h1/text()"}},
    )
    assert_rows(job.records(crawl).select("agency"), [(["Parks"],)])


@pytest.mark.parametrize(
    "later_page",
    ["/search/sss/{offset}?query={box}", "/find?from={offset}&query={box}"],
)
def test_classifieds_supports_custom_pagination_url_and_time_xpath(
    tables_of, later_page
):
    pages = {
        "/": made_up.city_index(["http://ads.test"]),
        made_up.SEARCH_PATH_TEMPLATE.format("grip"): made_up.search_page(
            [], "150", "1 - 100", "grip"
        ),
        later_page.format(offset=100, box="grip"): made_up.search_page(
            [("/tlg/1.html", "new")], "150", "101 - 150"
        ),
        "/tlg/1.html": "<time>2024-02-28</time>" + made_up.reply_form("kim@one.test"),
    }
    job = replace(
        Classifieds(),
        later_page_url="http://{host}" + later_page,
        posted_time=Values("//time/text()"),
    )
    inputs = make_crawl_inputs(
        tables_of, 1, {f"http://ads.test{path}": html for path, html in pages.items()}
    )
    assert_rows(
        job.contacts(job.read(inputs, DAY)).select("email"), [("kim@one.test",)]
    )


@pytest.mark.parametrize(
    ("paths", "rows"),
    [
        (
            {"dates": "//main/div/span/text()"},
            replace(InlineBoard().blocks, path="//main/div"),
        ),
        (
            {"dates": "//tr/td[1]/text()", "texts": "//tr/td[2]/p/text()"},
            Rows("//tr", {"date_text": "td[1]/text()", "texts": "td[2]/p/text()"}),
        ),
        (
            {"dates": "//main//dt/text()", "texts": "//main//dd/text()"},
            Entries(
                "//main",
                {"date_text": "//main//dt/text()", "texts": "//main//dd/text()"},
                "*",
            ),
        ),
        (
            {
                "rows": "//dt",
                "one_per_row": "texts",
                "dates": "//dt/text()",
                "texts": "//dd/text()",
            },
            Entries(
                "//dt", {"date_text": "//dt/text()", "texts": "//dd/text()"}, "texts"
            ),
        ),
    ],
)
def test_cell_xpaths_are_converted_to_row_selectors(tables_of, paths, rows):
    job = InlineBoard()
    assert own_fields(tables_of(crawl_sites=SITES).sites, [job], {5: paths}) == {
        job.blocks: {rows: [5]}
    }


@pytest.mark.parametrize(
    "paths",
    [
        {4: {"links": "//a["}},
        {4: {"dates": "//i/text()"}},
        {5: {"dates": "//i/text()"}},
        {99: {"links": "//a/@href"}},
    ],
)
def test_invalid_xpath_overrides_are_rejected_without_reading_pages(tables_of, paths):
    with pytest.raises(ValueError):
        own_fields(tables_of(crawl_sites=SITES).sites, CONTACT_JOBS, paths)


@pytest.mark.parametrize(
    "job",
    [jobs.paged_board, jobs.directory, jobs.publish_contact_lists, jobs.site_paths_run],
)
def test_job_rejects_renamed_column_before_writing(spark, tables_of, tmp_path, job):
    tables = tables_of(crawl_sites=SITES)
    path = tables.path("crawl_pages")
    pq.write_table(pq.read_table(path).rename_columns({"html": "body"}), path)
    with pytest.raises(ValueError, match="crawl_pages.html"):
        job(spark, tables.folder, str(tmp_path))
    assert not list(tmp_path.iterdir())
