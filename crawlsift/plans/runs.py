"""End-to-end pipelines that run multiple jobs from a single scan of the pages and persist the results."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.operators.seen import first_seen, new_values
from crawlsift.operators.skew import count_per_key
from crawlsift.plans.boards import DatedBoard, InlineBoard, PagedBoard, UndatedBoard
from crawlsift.plans.classifieds import Classifieds
from crawlsift.plans.crawl import ContactJob, Crawl, Days, Job
from crawlsift.plans.directory import Directory
from crawlsift.plans.site_paths import SitePaths, own_fields
from crawlsift.scratch import materialize_all
from crawlsift.sources.ledger import LINE_BREAK_PATTERN, Ledger
from crawlsift.sources.records import OfficeTable
from crawlsift.sources.store import save
from crawlsift.sources.tables import CrawlInputs, Tables

log = logging.getLogger(__name__)

DATED_JOBS = (Classifieds(), PagedBoard(), DatedBoard(), InlineBoard())
CONTACT_JOBS = (*DATED_JOBS, UndatedBoard())


def read_crawl(
    inputs: CrawlInputs,
    jobs: Sequence[Job],
    days: Days,
    site_paths: SitePaths | None = None,
    links_only: bool = False,
) -> Crawl:
    """Extract the jobs' fields (only link fields if ``links_only``) and any per-site overrides in a single scan.

    Each field is extracted only on hosts in scope for the sites that use it, so no job adds work on another's pages.
    """
    overrides = own_fields(inputs.sites, jobs, site_paths or {})
    field_scopes = defaultdict(set)
    for job in jobs:
        for field in job.link_fields if links_only else job.fields:
            field_scopes[field].add(job.layout)
    for field, site_ids in (
        item for sites_by_field in overrides.values() for item in sites_by_field.items()
    ):
        field_scopes[field].update(site_ids)
    restricted = {
        field: scope
        for field, scope in field_scopes.items()
        if any(job.layout not in scope for job in jobs)
    }
    job_inputs = inputs.of_layouts(*(job.layout for job in jobs))
    starts_only = not any(job.link_fields for job in jobs)
    return replace(
        Crawl.read(
            job_inputs,
            field_scopes,
            days,
            used_only_by=restricted,
            starts_only=starts_only,
        ),
        own_fields=overrides,
    )


def find_contacts(crawl: Crawl, jobs: Sequence[ContactJob]) -> DataFrame:
    """Return the union of all jobs' contact hits, with columns ``site_id``, ``email``, ``day`` and ``url``."""
    if len(jobs) == 1:
        return jobs[0].contacts(crawl)
    contact_dfs = materialize_all(
        crawl.pages.sparkSession, [partial(job.contacts, crawl) for job in jobs]
    )
    return reduce(DataFrame.unionByName, contact_dfs)


def record_contacts(
    inputs: CrawlInputs,
    ledger: Ledger,
    jobs: Sequence[ContactJob],
    days: Days,
    site_paths: SitePaths | None = None,
) -> DataFrame:
    """Run jobs for a day or date range, write their new values to the ledger in one append, and return those values.

    Each value has the earliest ``day`` it was found and the minimum ``url`` on that day, as if the days had been
    processed sequentially.
    """
    return ledger.add(find_contacts(read_crawl(inputs, jobs, days, site_paths), jobs))


def record_contacts_with_gains(
    inputs: CrawlInputs,
    ledger: Ledger,
    day: date,
    site_paths: SitePaths,
    jobs: Sequence[ContactJob] = CONTACT_JOBS,
) -> DataFrame:
    """Like :func:`record_contacts`, with a ``gained`` flag for values that the layout's default paths would miss."""
    crawl = read_crawl(inputs, jobs, Days.only(day), site_paths)
    has_overrides = F.col("site_id").isin(list(site_paths))
    baseline_crawl = replace(
        crawl, own_fields={}, starts=crawl.starts.filter(has_overrides)
    )
    contacts_df, baseline_df = materialize_all(
        crawl.pages.sparkSession,
        [partial(find_contacts, variant, jobs) for variant in (crawl, baseline_crawl)],
    )
    baseline_keys_df = (
        baseline_df.select("site_id", "email")
        .distinct()
        .withColumn("gained", F.lit(False))
    )
    added_df = ledger.add(contacts_df).join(
        baseline_keys_df, ["site_id", "email"], "left"
    )
    return added_df.withColumn("gained", F.coalesce("gained", has_overrides))


def publish_contact_lists(
    tables: Tables,
    output_dir: str,
    day: date,
    site_names: Sequence[str] | None = None,
    site_paths: SitePaths | None = None,
) -> DataFrame:
    """Append a day's new contacts for the given sites (default: all) to plain text lists and return all lines.

    The lists are seeded from the input ledger. After that, contacts are deduplicated against the lists themselves.
    """
    inputs = _inputs_for_sites(tables, site_names)
    contacts_df = find_contacts(
        read_crawl(inputs, CONTACT_JOBS, Days.only(day), site_paths), CONTACT_JOBS
    )
    text_ledger = Ledger(tables.spark, output_dir, "text").start_from(
        tables.ledger, line_break=LINE_BREAK_PATTERN
    )
    text_ledger.add(contacts_df.select("site_id", "email"))
    return text_ledger.numbered_lines()


def replay_contacts(
    inputs: CrawlInputs,
    ledger_df: DataFrame,
    first_day: date,
    last_day: date,
    jobs: Sequence[ContactJob] = CONTACT_JOBS,
) -> DataFrame:
    """Return the contacts each past daily run would have added to a ledger, using only pages fetched as of that day."""
    crawl = read_crawl(inputs, jobs, Days(first_day, last_day, as_fetched=True))
    return new_values(find_contacts(crawl, jobs), ledger_df, "email")


def run_resumably(
    inputs: CrawlInputs,
    ledger: Ledger,
    day: date,
    jobs: Sequence[ContactJob] = CONTACT_JOBS,
    site_paths: SitePaths | None = None,
) -> list[str]:
    """Run a day's pending jobs, with one append per job, and return their layouts.

    A job's append and its completion marker are committed atomically, so retrying after an interruption at any
    point leaves the ledger in the same state as a single successful run.
    """
    jobs_by_label = {f"{day}-{job.layout}": job for job in jobs}
    pending_jobs = {
        label: job
        for label, job in jobs_by_label.items()
        if not ledger.store.has(label)
    }
    if pending_jobs:
        crawl = read_crawl(
            inputs, list(pending_jobs.values()), Days.only(day), site_paths
        )
        for label, job in pending_jobs.items():
            ledger.add(job.contacts(crawl), label)
            log.info("Finished %s for %s", job.layout, day)
    return [job.layout for job in pending_jobs.values()]


def run_day(
    tables: Tables,
    output_dir: str,
    day: date,
    site_names: Sequence[str] | None = None,
    contact_jobs: Sequence[ContactJob] = CONTACT_JOBS,
    directory_job: Directory = Directory(),
    site_paths: SitePaths | None = None,
) -> DataFrame:
    """Run one day's jobs for the given sites (default: all) and return a per-site report.

    New contacts are written to ``output_dir/ledger`` (seeded from the input ledger), directory records to
    ``output_dir/offices`` and the report to ``output_dir/reports/<day>``. A site with an unsupported layout is
    reported as ``rejected`` and does not fail the run.
    """
    inputs = _inputs_for_sites(tables, site_names)
    jobs = [*contact_jobs, directory_job]
    supported_layouts = [job.layout for job in jobs]
    crawl = read_crawl(inputs, jobs, Days.only(day), site_paths)

    df_builders = [
        lambda: first_seen(find_contacts(crawl, contact_jobs), "email", ["day", "url"]),
        lambda: directory_job.records(crawl),
        lambda: crawl.start_pages(*supported_layouts).select("site_id"),
    ]
    contacts_df, records_df, start_pages_df = materialize_all(tables.spark, df_builders)
    added_df = (
        Ledger(tables.spark, f"{output_dir}/ledger")
        .start_from(tables.ledger)
        .add(contacts_df)
    )
    OfficeTable(tables.spark, f"{output_dir}/offices").upsert(records_df)

    offices_df = records_df.select("site_id")
    dfs_by_metric = {
        "start_pages": start_pages_df,
        "found": contacts_df.select("site_id").union(offices_df),
        "added": added_df.select("site_id").union(offices_df),
    }
    counts_df = count_per_key("site_id", dfs_by_metric)
    outcome = (
        F.when(F.col("layout").isin(supported_layouts), "done")
        .otherwise("rejected")
        .alias("outcome")
    )
    report_df = (
        inputs.sites.select("site_id", "layout", outcome)
        .join(counts_df, "site_id", "left")
        .fillna(0)
    )
    return save(report_df, f"{output_dir}/reports/{day}")


def _inputs_for_sites(tables: Tables, site_names: Sequence[str] | None) -> CrawlInputs:
    inputs = tables.crawl_inputs
    if site_names is None:
        return inputs
    sites_df = inputs.sites.filter(F.col("site_name").isin(list(site_names)))
    unknown = set(site_names) - {
        row.site_name
        for row in sites_df.select("site_name").distinct().take(len(site_names))
    }
    if unknown:
        raise ValueError(f"no such sites: {sorted(unknown)}")
    return replace(inputs, sites=sites_df)
