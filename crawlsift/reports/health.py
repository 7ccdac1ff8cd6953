"""Crawl health reports on funnel drop-off, keyword yield and broken selectors."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.text import first_of
from crawlsift.operators.extract import ALL_LINKS, explode_rows
from crawlsift.operators.fields import Addresses, Values, read_fields
from crawlsift.operators.filters import by_layout
from crawlsift.operators.links import keyword_urls
from crawlsift.operators.pages import usable_fetches, with_url_key
from crawlsift.operators.sites import of_layout, with_allowed, with_site
from crawlsift.operators.skew import count_per_key, skew_join, narrow_to
from crawlsift.plans.boards import PagedBoard
from crawlsift.plans.crawl import Crawl, Days, build_requests
from crawlsift.plans.listings import layout_rows, row_fields
from crawlsift.scratch import materialize, materialize_parsed
from crawlsift.sources.tables import CrawlInputs

CRAWL_STAGES = ("search", "results", "posting")
REQUEST_OUTCOMES = ("offsite", "found", "unusable", "missing")


def trace_requests(
    inputs: CrawlInputs, days: Days, job: PagedBoard = PagedBoard()
) -> DataFrame:
    """Return each URL the paged-board job requests, by site and stage (``hop``), with its outcome (``fate``).

    The outcome is ``offsite``, ``found``, ``unusable`` (all fetches failed) or ``missing`` (never fetched).
    """
    crawl = Crawl.read(
        inputs.of_layouts(job.layout), [job.pager, job.links, job.dates], days
    )
    by_stage = [
        crawl.start_requests(job.layout),
        job.result_requests(crawl, beyond_stored=True),
        job.posting_requests(crawl),
    ]
    labelled = (
        df.select("site_id", F.lit(stage).alias("hop"), "url")
        for stage, df in zip(CRAWL_STAGES, by_stage)
    )
    requests = with_url_key(reduce(DataFrame.unionByName, labelled))
    deduped = with_allowed(
        requests.groupBy("site_id", "hop", "url_key").agg(F.min("url").alias("url")),
        inputs.sites,
    )

    attempted = (
        with_url_key(inputs.fetches)
        .select("url_key", F.lit(True).alias("tried"))
        .distinct()
    )
    statuses = attempted.join(
        crawl.pages.select("url_key", "page_id"), "url_key", "left"
    )
    outcome = (
        F.when(~F.col("allowed") & (F.col("hop") != "search"), "offsite")
        .when(F.col("page_id").isNotNull(), "found")
        .when(F.col("tried"), "unusable")
        .otherwise("missing")
    )
    return materialize(
        deduped.join(statuses, "url_key", "left").select(
            "site_id", "hop", "url", outcome.alias("fate")
        )
    )


def compute_crawl_funnel(traced: DataFrame, sites: DataFrame) -> DataFrame:
    """Count traced requests by outcome for each given site and crawl stage."""
    outcome_counts = (
        F.count_if(F.col("fate") == outcome).alias(outcome)
        for outcome in REQUEST_OUTCOMES
    )
    counts = traced.groupBy("site_id", "hop").agg(
        F.count("*").alias("wanted"), *outcome_counts
    )
    site_stages = sites.select(
        "site_id", F.explode(F.lit(list(CRAWL_STAGES))).alias("hop")
    )
    return site_stages.join(counts, ["site_id", "hop"], "left").fillna(0)


def compute_keyword_yield(inputs: CrawlInputs) -> DataFrame:
    """Count searches, postings and contacts per keyword on the dated and undated boards.

    ``sole_contacts`` counts contacts no other keyword finds on the same site, which dropping the keyword would lose.
    """
    boards = (layouts.DATED_BOARD, layouts.UNDATED_BOARD)
    addresses = Addresses("alpha")
    crawl = Crawl.read(
        inputs.of_layouts(*boards), [*row_fields(*boards).values(), addresses]
    )
    searches = crawl.open(
        crawl.start_requests(*boards).filter(F.col("keyword").isNotNull()),
        **row_fields(*boards)
    )
    rows = explode_rows(
        with_site(searches, inputs.sites, "layout").withColumn(
            "rows", layout_rows(*boards)
        ),
        "rows",
    )
    posting_pages = crawl.follow(
        build_requests(rows, "href", "keyword"), addresses=addresses
    )
    postings = materialize(
        posting_pages.select("site_id", "keyword", first_of("addresses").alias("email"))
    )

    contacts = postings.filter(F.col("email").isNotNull()).distinct()
    overlap = contacts.groupBy("site_id", "email").agg(
        F.min("keyword").alias("keyword"), F.count("*").alias("finders")
    )
    metric_inputs = {
        "searches": searches,
        "postings": postings,
        "contacts": contacts,
        "sole_contacts": overlap.filter("finders = 1"),
    }
    return (
        inputs.keywords.distinct()
        .join(count_per_key("keyword", metric_inputs), "keyword", "left")
        .fillna(0)
    )


def compute_selector_health(inputs: CrawlInputs) -> DataFrame:
    """Compute the share of fetched start pages where the layout's main selector has no matches, per site and day.

    A daily miss rate (``barren_share``) well above that of all prior days (``earlier_share``) suggests a redesign.
    """
    selectors = {
        **layouts.LISTING_ROWS,
        layouts.CLASSIFIEDS: Values(layouts.CITY_LINKS),
        layouts.DIRECTORY: Values(ALL_LINKS),
    }
    join_keys = ["site_id", "layout", "url_key"]
    templates = of_layout(inputs.start_urls, inputs.sites, *selectors)
    urls = keyword_urls(templates, inputs.keywords, layouts.keyword_space())
    seeds = materialize(with_url_key(urls).select(*join_keys).distinct())

    # The scan cannot be pruned when there are too many seed URLs, so also apply the exact semi join before parsing.
    fetches = narrow_to(
        of_layout(usable_fetches(inputs.fetches), inputs.sites, *selectors),
        seeds,
        join_keys,
    )
    conditions = {
        selector: F.col("layout") == layout for layout, selector in selectors.items()
    }
    parsed = read_fields(
        fetches,
        selectors,
        conditions,
        lambda df: skew_join(df, seeds, join_keys, "left_semi"),
    )
    detail_links = F.filter(
        layouts.DIRECTORY, lambda href: href.contains(layouts.DETAIL_URL.lstrip("/"))
    )
    parsed = parsed.withColumn(layouts.DIRECTORY, detail_links)
    is_miss = by_layout({layout: F.size(layout) == 0 for layout in selectors}).alias(
        "is_barren"
    )
    daily = (
        materialize_parsed(
            parsed.select(
                "site_id",
                "page_id",
                F.to_date("fetched_at").alias("fetch_day"),
                is_miss,
            )
        )
        .distinct()
        .groupBy("site_id", "fetch_day")
        .agg(F.count("*").alias("fetches"), F.count_if("is_barren").alias("barren"))
    )
    prior_window = (
        Window.partitionBy("site_id")
        .orderBy("fetch_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily.withColumns(
        {
            "barren_share": F.col("barren") / F.col("fetches"),
            "earlier_share": F.sum("barren").over(prior_window)
            / F.sum("fetches").over(prior_window),
        }
    )
