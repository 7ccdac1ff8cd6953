"""Tests for job runs: idempotency, resuming after failure, XPath overrides and input validation."""

from dataclasses import dataclass, replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from crawlsift import (
    Days,
    InlineBoard,
    Ledger,
    Stage,
    Tables,
    UndatedBoard,
    Values,
    links_at,
    matches_at,
)
from crawlsift.plans import runs, stages
from crawlsift.queries import jobs, records
from crawlsift.sources.records import OfficeTable
from tests import made_up
from tests.compare import assert_rows, collect_rows

DAY = date(2024, 2, 28)


def test_rerun_is_idempotent(spark, odd_world, tmp_path):
    added_df = jobs.inline_board(
        spark, odd_world.folder, str(tmp_path), date(2024, 3, 5), days_back=5
    )
    assert_rows(added_df, odd_world.added(["inline_board"], date(2024, 2, 29)))
    assert_rows(
        jobs.inline_board(
            spark, odd_world.folder, str(tmp_path), date(2024, 2, 29), days_back=0
        ),
        [],
    )
    assert (
        Ledger(spark, f"{tmp_path}/ledger").read().count()
        == len(odd_world.rows("ledger_lines")) + added_df.count()
    )


@dataclass(frozen=True)
class FailingBoard(InlineBoard):
    def contacts(self, crawl):
        return (
            super()
            .contacts(crawl)
            .withColumn("url", F.raise_error("lost").cast("string"))
        )


def test_failed_run_resumes_with_remaining_jobs(spark, odd_world, tmp_path):
    tables = Tables(spark, odd_world.folder)
    ledger = Ledger(spark, str(tmp_path)).start_from(tables.ledger)
    with pytest.raises(Exception, match="lost"):
        runs.run_resumably(
            tables.crawl_inputs, ledger, DAY, [UndatedBoard(), FailingBoard()]
        )

    board_jobs = [UndatedBoard(), InlineBoard()]
    assert runs.run_resumably(
        tables.crawl_inputs, Ledger(spark, str(tmp_path)), DAY, board_jobs
    ) == ["inline_board"]
    assert runs.run_resumably(tables.crawl_inputs, ledger, DAY, board_jobs) == []
    added_df = ledger.additions().select("site_id", "email", "url")
    assert_rows(added_df, odd_world.added(["undated_board", "inline_board"], DAY))


def test_run_with_invalid_arguments_writes_no_output(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="no such sites"):
        runs.run_day(Tables(spark, odd_dir), str(tmp_path), DAY, ["ads", "typo"])
    with pytest.raises(ValueError, match="crawl_pages is missing"):
        runs.run_day(Tables(spark, f"{odd_dir}/elsewhere"), str(tmp_path), DAY)
    with pytest.raises(ValueError, match="lies before"):
        jobs.backfill_days(spark, odd_dir, str(tmp_path), DAY, date(2024, 2, 1))
    assert not list(tmp_path.iterdir())


def test_job_runs_with_xpath_override_and_no_existing_ledger(
    spark, tables_of, tmp_path
):
    pages = {
        "http://undated.test/": '<h2 class="hit"><a href="/job/1">',
        "http://undated.test/job/1": "kim@one.test",
    }
    tables = tables_of(
        crawl_sites=made_up.EdgeCaseCrawl.SITES,
        start_urls=[(4, "http://undated.test/"), (4, "http://undated.test/?q={}")],
        crawl_pages=[
            made_up.make_fetch_row(page_id, *page)
            for page_id, page in enumerate(pages.items())
        ],
    )
    job = replace(UndatedBoard(), links=Values('//*[@class="hit"]/a/@href'))
    added_df = runs.record_contacts(
        tables.crawl_inputs, Ledger(spark, str(tmp_path)), [job], Days.only(DAY)
    )
    assert_rows(added_df, [(4, "kim@one.test", DAY, "http://undated.test/job/1")])


@pytest.mark.parametrize(
    "chain",
    [
        [],
        [links_at("same", "//a/@href"), links_at("same", "//a/@href")],
        [
            matches_at("gives no links", "//p/text()", "x"),
            links_at("next", "//a/@href"),
        ],
        [Stage("unknown column", {}, lambda pages_df: pages_df.select("missing"))],
        [Stage("not a field", {"hrefs": 7}, lambda pages_df: pages_df)],
    ],
)
def test_invalid_stage_chains_are_rejected(spark, chain):
    with pytest.raises(ValueError):
        stages.validate_stages(spark, chain)


def test_upsert_records_is_idempotent(spark, odd_dir, tmp_path):
    offices = OfficeTable(spark, f"{tmp_path}/offices")
    records.upsert_records(spark, odd_dir, str(tmp_path))
    initial_rows = collect_rows(offices.read())
    rerun_df = records.upsert_records(spark, odd_dir, str(tmp_path))
    assert_rows(
        rerun_df.select("action", "changed_fields").distinct(),
        [("kept", None), ("replaced", 0)],
    )
    assert_rows(offices.read(), initial_rows)
