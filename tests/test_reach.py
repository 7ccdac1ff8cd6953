"""Tests that jobs read and parse only reachable pages. All sites and pages are synthetic."""

import json
from datetime import date

import pytest

from crawlsift import (
    Classifieds,
    Days,
    Directory,
    InlineBoard,
    Tables,
    UndatedBoard,
    cli,
)
from crawlsift.operators import skew
from crawlsift.plans import crawl
from crawlsift.plans.runs import read_crawl
from crawlsift.reports.postings import build_posting_catalog
from crawlsift.sources.ledger import Ledger
from tests import made_up
from tests.compare import assert_rows
from tests.made_up import make_fetch_row

DAY = Days.only(date(2024, 2, 28))


@pytest.fixture
def parsed(monkeypatch):
    """Record the page IDs passed to ``crawl.read_fields``, including repeats."""
    page_ids = []
    original_read_fields = crawl.read_fields

    def read_fields_spy(pages_df, *args):
        page_ids.extend(row.page_id for row in pages_df.select("page_id").collect())
        return original_read_fields(pages_df, *args)

    monkeypatch.setattr(crawl, "read_fields", read_fields_spy)
    return page_ids


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_inline_board_parses_only_current_start_pages(
    spark, odd_world, parsed, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    read_crawl(Tables(spark, odd_world.folder).crawl_inputs, [InlineBoard()], DAY)
    assert (
        sorted(parsed)
        == sorted(page.page_id for page in odd_world.start_pages(5))
        != []
    )


def test_link_following_job_does_not_parse_superseded_fetches(tables_of, tripwire):
    pages = [
        make_fetch_row(
            1, "http://a.test/", made_up.undated_results(["/job/1"]) + tripwire, 4
        ),
        make_fetch_row(2, "http://a.test/", made_up.undated_results(["/job/2"]), 4),
        make_fetch_row(3, "http://a.test/job/2", "kim@one.test", 4),
    ]
    sites = [(4, "a", "undated_board", ["a.test"], None)]
    tables = tables_of(
        crawl_sites=sites, start_urls=[(4, "http://a.test/")], crawl_pages=pages
    )
    job = UndatedBoard()
    assert_rows(
        job.contacts(read_crawl(tables.crawl_inputs, [job], DAY)).select("email"),
        [("kim@one.test",)],
    )


@pytest.mark.parametrize("inline_values", [skew.INLINE_VALUES, 1])
def test_site_xpath_overrides_apply_only_to_reachable_hosts(
    tables_of, tripwire, monkeypatch, inline_values
):
    monkeypatch.setattr(skew, "INLINE_VALUES", inline_values)
    listing = f'<p id="hits">{made_up.link("http://a.test/job")}'
    job = UndatedBoard()
    pages = {
        "http://start.test/": listing,
        "http://b.test/": listing + tripwire,
        "http://a.test/job": "kim@one.test",
    }
    tables = tables_of(
        crawl_sites=[
            (1, "a", "undated_board", ["a.test"], None),
            (2, "b", "undated_board", ["b.test"], None),
        ],
        start_urls=[(1, "http://start.test/"), (2, "http://b.test/")],
        crawl_pages=[
            make_fetch_row(page_id, *page, 2)
            for page_id, page in enumerate(pages.items())
        ],
    )
    parsed_crawl = read_crawl(
        tables.crawl_inputs, [job], DAY, {1: {"links": '//*[@id="hits"]/a/@href'}}
    )
    assert_rows(
        job.contacts(parsed_crawl).select("site_id", "email"), [(1, "kim@one.test")]
    )


@pytest.mark.parametrize("inline_values", [skew.INLINE_VALUES, 1])
def test_job_skips_pages_reachable_only_by_other_jobs(
    tables_of, tripwire, monkeypatch, inline_values
):
    monkeypatch.setattr(skew, "INLINE_VALUES", inline_values)
    form = '<div><ul><li><input value="kim@one.test">'
    board = UndatedBoard()
    classifieds = Classifieds()
    pages = {
        "http://board.test/": form + tripwire,
        "http://ads.test/": form,
        "http://a.both.test/": form,
        "none": form,
    }
    tables = tables_of(
        crawl_sites=[
            (1, "board", board.layout, ["board.test", "both.test"], None),
            (2, "ads", classifieds.layout, ["ads.test", "a.both.test"], None),
        ],
        crawl_pages=[
            make_fetch_row(page_id, *page, 2)
            for page_id, page in enumerate(pages.items())
        ],
    )
    parsed_crawl = read_crawl(tables.crawl_inputs, [board, classifieds], DAY)
    size_exprs = (
        f"size({parsed_crawl.columns[field]})"
        for field in (board.addresses, classifieds.form_values)
    )
    assert_rows(
        parsed_crawl.pages.selectExpr("page_id", *size_exprs),
        [(0, 1, 0), (1, 0, 1), (2, 1, 1), (3, 1, 1)],
    )


def test_site_without_domains_reads_hostless_start_page(tables_of):
    tables = tables_of(
        crawl_sites=[
            (1, "board", "undated_board", [], None),
            (2, "ads", "classifieds", ["ads.test"], None),
        ],
        start_urls=[(1, "saved.htm")],
        crawl_pages=[
            make_fetch_row(1, "saved.htm", made_up.undated_results(["/job/1"]), 1)
        ],
    )
    parsed_crawl = read_crawl(
        tables.crawl_inputs, [board := UndatedBoard(), Classifieds()], DAY
    )
    assert [
        page.links
        for page in parsed_crawl.start_pages(board.layout, links=board.links).collect()
    ] == [["/job/1"]]


def test_catalog_parses_posting_only_if_title_needs_repair(tables_of, tripwire):
    pages = {
        "http://a.test/": made_up.undated_results(["/job/1", "/job/2"]),
        "http://a.test/job/1": f"<title> Grip</title>{tripwire}",
        "http://a.test/job/2": "<!--<title>old</title>--><title>R&amp;D</title>",
    }
    tables = tables_of(
        crawl_sites=[(4, "a", "undated_board", ["a.test"], None)],
        crawl_pages=[
            make_fetch_row(page_id, *page, 4)
            for page_id, page in enumerate(pages.items())
        ],
    )
    assert_rows(
        build_posting_catalog(tables.fetches, tables.sites).select("page_id", "title"),
        [(1, " Grip"), (2, "R&D")],
    )


def test_unreachable_hosts_are_not_parsed_with_large_domain_allowlist(
    tables_of, parsed
):
    domains = [
        *(f"office{number}.test" for number in range(5_000)),
        "WWW.office7.test",
        "a.b.deep.example",
    ]
    reachable_hosts = ["office1.test", "www.office7.test", "x.a.b.deep.example"]
    urls = [
        f"http://{host}/jur_detail.aspx?id=1"
        for host in (*reachable_hosts, "myoffice1.test", "b.deep.example", "test")
    ]
    pages = {"http://start.example/": "".join(map(made_up.link, urls)), "hostless": ""}
    pages |= dict.fromkeys(urls, made_up.office())
    tables = tables_of(
        crawl_sites=[(6, "offices", "directory", domains, None)],
        start_urls=[(6, "http://start.example/")],
        crawl_pages=[
            make_fetch_row(page_id, *page, 6)
            for page_id, page in enumerate(pages.items())
        ],
    )
    records_df = Directory().records(
        read_crawl(tables.crawl_inputs, [Directory(), UndatedBoard()], DAY)
    )
    assert sorted(parsed) == [0, 1, 2, 3, 4]
    assert_rows(records_df.select("url"), [(url,) for url in urls[:3]])


@pytest.mark.parametrize(
    ("store", "source"),
    [("snapshot", "--from-snapshot"), ("load-pages", "--from-loaded")],
)
def test_single_site_job_prunes_files_of_other_sites(
    spark, tables_of, tmp_path, store, source
):
    site_names = {site_id: f"site{site_id}" for site_id in range(1, 6)}
    output_dir = tmp_path / "out"
    pages = []
    for site_id, name in site_names.items():
        pages.append(
            make_fetch_row(
                site_id,
                f"http://{name}.test/",
                made_up.undated_results([f"//jobs.{name}.test/1"]),
                site_id,
            )
        )
        pages.append(
            make_fetch_row(
                10 + site_id,
                f"http://jobs.{name}.test/1",
                f"kim@{'abcdef'[site_id]}.test",
                5,
            )
        )
    tables = tables_of(
        crawl_sites=[
            (site_id, name, "undated_board", [f"{name}.test"], None)
            for site_id, name in site_names.items()
        ],
        start_urls=[
            (site_id, f"http://{name}.test/") for site_id, name in site_names.items()
        ],
        crawl_pages=pages,
    )
    columns = ("page_id", "site_id", "url", "html", "http_status")
    dump_path = tmp_path / "dump.jsonl"
    dump_path.write_text(
        "\n".join(json.dumps(dict(zip(columns, page))) for page in pages)
    )
    cli.main(
        [
            store,
            "--input",
            tables.folder if store == "snapshot" else str(dump_path),
            "--output",
            str(output_dir),
        ]
    )

    stored_df = spark.read.option("recursiveFileLookup", True).parquet(str(output_dir))
    other_site_files = {
        row[0]
        for row in stored_df.filter("url NOT LIKE '%site2%'")
        .select("_metadata.file_path")
        .collect()
    }
    assert len(other_site_files) == 4
    for file_uri in other_site_files:
        with open(file_uri.removeprefix("file:"), "w") as corrupt_file:
            corrupt_file.write("made unreadable for the test")
    cli.main(
        [
            "publish",
            "--input",
            tables.folder,
            "--output",
            str(output_dir),
            source,
            "--sites",
            "site2",
        ]
    )
    assert_rows(
        Ledger(spark, f"{output_dir}/lists", "text").read(), [(2, "kim@c.test")]
    )
