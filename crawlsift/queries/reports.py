"""Queries that report on postings, crawl health and the link graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.plans.crawl import Days
from crawlsift.queries.defaults import TARGET_DAY, output_folder
from crawlsift.reports import health, link_graph, postings, search
from crawlsift.sources.store import save
from crawlsift.sources.tables import Tables


def posting_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a catalog of postings listed across all sites, including the title and contact for stored postings."""
    tables = Tables(spark, data_dir)
    return save(
        postings.build_posting_catalog(tables.fetches, tables.sites),
        f"{output_folder(spark, out_dir)}/catalog",
    )


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword occurrence counts and email addresses for each stored posting."""
    tables = Tables(spark, data_dir)
    return search.search_postings(tables.fetches, tables.sites, tables.read("keywords"))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each posting was listed, how high it ranked and how many dates it showed."""
    tables = Tables(spark, data_dir)
    return postings.compute_posting_lifetimes(tables.read("listing_rows"), tables.sites)


def pairing_audit(
    spark: SparkSession, data_dir: str, day: date = TARGET_DAY
) -> DataFrame:
    """Find postings that are assigned another row's date when links and dates are paired by position."""
    tables = Tables(spark, data_dir)
    return postings.audit_date_pairing(tables.fetches, tables.sites, F.lit(day))


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings and contacts found by each search keyword, and the contacts exclusive to it."""
    return health.compute_keyword_yield(Tables(spark, data_dir).crawl_inputs)


def crawl_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = TARGET_DAY,
) -> DataFrame:
    """Count paged-board request outcomes per crawl stage and write the URLs that still need fetching."""
    tables = Tables(spark, data_dir)
    traced = health.trace_requests(tables.crawl_inputs, Days.only(day))
    save(
        traced.filter(F.col("fate").isin("unusable", "missing")),
        f"{output_folder(spark, out_dir)}/to_fetch",
    )
    return health.compute_crawl_funnel(
        traced, tables.sites.filter(F.col("layout") == layouts.PAGED_BOARD)
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main selector's miss rate on start pages per site and day to help detect redesigns."""
    return health.compute_selector_health(Tables(spark, data_dir).crawl_inputs)


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable page's link depth from its site's start pages."""
    return link_graph.compute_crawl_depth(Tables(spark, data_dir).crawl_inputs)


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each current page to prioritize refetching."""
    tables = Tables(spark, data_dir)
    return link_graph.compute_pagerank(tables.fetches, tables.sites)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored redirect to its final destination, flagging loops and broken chains."""
    return link_graph.resolve_redirects(Tables(spark, data_dir).read("crawl_pages"))
