"""End-to-end crawl jobs that read tables from a data directory and write a ledger or record table."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from crawlsift import layouts
from crawlsift.functions.addresses import ADDRESS_REGEXES
from crawlsift.operators.records import Step
from crawlsift.plans import runs, stages
from crawlsift.plans.boards import DatedBoard, InlineBoard, PagedBoard, UndatedBoard
from crawlsift.plans.classifieds import Classifieds
from crawlsift.plans.crawl import ContactJob, Days
from crawlsift.plans.directory import Directory
from crawlsift.plans.fetching import plan_fetches
from crawlsift.plans.site_paths import SitePaths
from crawlsift.queries.defaults import (
    DAYS_BACK,
    FIRST_DAY,
    RUN_DATE,
    TARGET_DAY,
    output_folder,
    redesigned_site_paths,
)
from crawlsift.sources.ledger import Ledger
from crawlsift.sources.records import CRAWLED_SCHEMA, write_records
from crawlsift.sources.store import save
from crawlsift.sources.tables import Tables

COMPANY_PROFILES = (
    stages.links_at("search", layouts.UNDATED_LINKS),
    stages.links_at("posting", '//a[@class="company"]/@href'),
    stages.matches_at("company", '//*[@id="profile"]//text()', ADDRESS_REGEXES["full"]),
)


def classifieds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
) -> DataFrame:
    """Add reply contacts from one day's classified postings to the ledger and return the new contacts."""
    return _record_job_contacts(
        spark, data_dir, out_dir, [Classifieds()], Days.only(day)
    ).drop("day")


def paged_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
) -> DataFrame:
    """Add all emails from one day's paged-board postings to the ledger and return the new contacts."""
    return _record_job_contacts(
        spark, data_dir, out_dir, [PagedBoard()], Days.only(day)
    ).drop("day")


def dated_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
) -> DataFrame:
    """Add the first email from each dated-board posting on ``day`` to the ledger and return the new contacts."""
    return _record_job_contacts(
        spark, data_dir, out_dir, [DatedBoard()], Days.only(day)
    ).drop("day")


def undated_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
) -> DataFrame:
    """Add the first email from each undated-board posting to the ledger and return the new contacts."""
    return _record_job_contacts(
        spark, data_dir, out_dir, [UndatedBoard()], Days.only(day)
    ).drop("day")


def inline_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Add emails from one day's inline-board blocks to the ledger and return the new contacts."""
    return _record_job_contacts(
        spark,
        data_dir,
        out_dir,
        [InlineBoard()],
        Days.only(run_date - timedelta(days_back)),
    ).drop("day")


def directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Sequence[Step] = (),
) -> DataFrame:
    """Write and return one record for each office linked from a directory's index."""
    job = Directory(steps=steps)
    records = job.records(job.read(Tables(spark, data_dir).crawl_inputs))
    return write_records(
        records, f"{output_folder(spark, out_dir)}/records", schema=CRAWLED_SCHEMA
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
    site_names: Sequence[str] | None = None,
) -> DataFrame:
    """Run each site's job for one day, write the contacts and records, and return a per-site summary."""
    return runs.run_day(
        Tables(spark, data_dir), output_folder(spark, out_dir), day, site_names
    )


def publish_contact_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
) -> DataFrame:
    """Append one day's new contacts to each site's plain-text list, then read back and return all lines."""
    return runs.publish_contact_lists(
        Tables(spark, data_dir), f"{output_folder(spark, out_dir)}/lists", day
    )


def site_paths_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
    site_paths: SitePaths | None = None,
) -> DataFrame:
    """Add one day's contacts to the ledger using per-site XPath overrides, flagging those due to the overrides."""
    tables = Tables(spark, data_dir)
    inputs = tables.crawl_inputs
    overrides = (
        redesigned_site_paths(inputs.sites, runs.CONTACT_JOBS)
        if site_paths is None
        else site_paths
    )
    return runs.record_contacts_with_gains(
        inputs, _init_ledger(tables, out_dir), day, overrides
    ).drop("day")


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Backfill the dated jobs over a date range, attributing each new contact to the first day it appears."""
    new_contacts = _record_job_contacts(
        spark, data_dir, out_dir, runs.DATED_JOBS, Days(first_day, last_day)
    )
    return new_contacts.withColumnRenamed("day", "target_day")


def replay_daily_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Recompute each past daily run's additions from the pages as of that day, without modifying the ledger."""
    tables = Tables(spark, data_dir)
    additions = runs.replay_contacts(
        tables.crawl_inputs, tables.ledger, first_day, last_day
    )
    return save(
        additions.withColumnRenamed("day", "run_day"),
        f"{output_folder(spark, out_dir)}/replayed",
    )


def plan_next_fetches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
    delays_ms: Mapping[str, int] = layouts.DOWNLOAD_DELAYS_MS,
) -> DataFrame:
    """Write a fetch plan for all URLs the jobs still need for one day, with per-host ordering and delays."""
    plan = plan_fetches(Tables(spark, data_dir).crawl_inputs, day, delays_ms)
    return save(plan, f"{output_folder(spark, out_dir)}/fetch_plan")


def run_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a multi-stage crawl to extract emails from company profiles linked from undated-board postings."""
    matches = stages.run_stages(
        Tables(spark, data_dir).crawl_inputs, layouts.UNDATED_BOARD, COMPANY_PROFILES
    )
    return matches.withColumnsRenamed({"value": "email", "referrers": "postings"})


def _record_job_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    jobs: Sequence[ContactJob],
    days: Days,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return runs.record_contacts(
        tables.crawl_inputs, _init_ledger(tables, out_dir), jobs, days
    )


def _init_ledger(tables: Tables, out_dir: str | None) -> Ledger:
    return Ledger(
        tables.spark, f"{output_folder(tables.spark, out_dir)}/ledger"
    ).start_from(tables.ledger)
