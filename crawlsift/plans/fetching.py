"""Plan the crawl frontier: pages that the jobs request but that are missing from the fetch log."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.urls import url_host
from crawlsift.operators.filters import by_layout, filter_domains
from crawlsift.operators.ordered import range_partition_rows
from crawlsift.operators.pages import with_url_key
from crawlsift.operators.sites import with_site
from crawlsift.plans.crawl import Crawl, Days, Job
from crawlsift.plans.directory import Directory
from crawlsift.plans.runs import CONTACT_JOBS, read_crawl
from crawlsift.plans.site_paths import SitePaths
from crawlsift.scratch import materialize_all
from crawlsift.sources.tables import CrawlInputs


def plan_fetches(
    inputs: CrawlInputs,
    day: date,
    delays_ms: Mapping[str, int] = layouts.DOWNLOAD_DELAYS_MS,
    jobs: Sequence[Job] = (*CONTACT_JOBS, Directory()),
    site_paths: SitePaths | None = None,
) -> DataFrame:
    """Build a fetch schedule per ``host`` for every ``url_key`` requested on a day that has no current page.

    ``site_id`` is the lowest requesting site id, and ``attempts`` counts failed fetches. ``turn`` is the position in
    the host's queue, ordered by attempts and then key, so untried URLs come first. ``wait_ms`` sums the delays of
    earlier requests, each set by its site's layout. Links are discovered only on stored pages, so replan after fetching.
    """
    if invalid_layouts := {job.layout for job in jobs} - {
        layout for layout, delay in delays_ms.items() if delay >= 0
    }:
        raise ValueError(f"{sorted(invalid_layouts)} need a delay of 0 ms or more")
    missing_df = missing_pages(
        read_crawl(inputs, jobs, Days.only(day), site_paths, links_only=True), jobs
    )
    delay = by_layout(
        {layout: F.lit(delay).cast("bigint") for layout, delay in delays_ms.items()}
    )
    with_delay_df = (
        with_site(missing_df, inputs.sites, "layout")
        .withColumn("delay", delay)
        .drop("layout")
    )
    # A single host may account for most URLs, so range partition its queue before numbering it to avoid skew.
    queues = range_partition_rows(with_delay_df, ["host"], ["attempts", "url_key"])
    scheduled_df = (
        queues.with_running_total("turn", F.lit(1))
        .with_running_total("done_ms", F.col("delay"))
        .rows
    )
    return scheduled_df.selectExpr(
        "url_key", "site_id", "host", "attempts", "turn", "done_ms - delay AS wait_ms"
    )


def missing_pages(crawl: Crawl, jobs: Sequence[Job]) -> DataFrame:
    """Return the ``url_key``, lowest ``site_id``, ``host`` and ``attempts`` of each requested page not yet stored."""
    job_dfs = materialize_all(
        crawl.pages.sparkSession,
        [partial(_requested_url_keys, job, crawl) for job in jobs],
    )
    requests = (
        reduce(DataFrame.union, job_dfs)
        .groupBy("url_key")
        .agg(F.min("site_id").alias("site_id"))
    )
    attempts = (
        with_url_key(crawl.inputs.fetches)
        .groupBy("url_key")
        .agg(F.count_distinct("page_id").alias("attempts"))
    )
    missing_df = (
        requests.join(crawl.pages, "url_key", "left_anti")
        .join(attempts, "url_key", "left")
        .fillna({"attempts": 0})
    )
    return missing_df.withColumn("host", url_host("url_key")).filter("host IS NOT NULL")


def _requested_url_keys(job: Job, crawl: Crawl) -> DataFrame:
    hops = [
        crawl.start_requests(job.layout),
        *(filter_domains(links, crawl.sites) for links in job.links_tried(crawl)),
    ]
    requests = reduce(DataFrame.union, (hop.select("site_id", "url") for hop in hops))
    return (
        with_url_key(requests).groupBy("url_key").agg(F.min("site_id").alias("site_id"))
    )
