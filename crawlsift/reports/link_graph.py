"""Link graph reports for stored pages: crawl depth, PageRank and redirect chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.urls import absolute_url, url_host, url_key
from crawlsift.layouts import keyword_space
from crawlsift.operators.extract import ALL_LINKS, extract_records
from crawlsift.operators.filters import filter_domains
from crawlsift.operators.graph import breadth_first, follow_chains, page_rank
from crawlsift.operators.links import follow_links, keyword_urls
from crawlsift.operators.pages import usable_fetches, with_url_key
from crawlsift.operators.sites import with_site
from crawlsift.operators.skew import (
    skew_join,
    skew_join_nullable,
    join_small_table,
    pick_per_key,
)
from crawlsift.scratch import materialize
from crawlsift.sources.tables import CrawlInputs

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def compute_crawl_depth(inputs: CrawlInputs) -> DataFrame:
    """Return the ``depth`` and ``parent_page_id`` of every page reachable through each site's allowed links."""
    pages = _get_pages_with_links(inputs.fetches)
    nodes = pages.select("url_key", F.col("page_id").alias("node"))
    seed_urls = keyword_urls(
        with_site(inputs.start_urls, inputs.sites, "layout"),
        inputs.keywords,
        keyword_space(),
    )
    seed_nodes = follow_links(
        seed_urls.select(F.col("site_id").alias("search"), "url"), nodes
    )

    # A link is an edge for every site that allows its target domain, not only the site that fetched the page.
    hosts = nodes.withColumn("labels", F.split(url_host("url_key"), r"\."))
    host_suffixes = F.transform(
        "labels",
        lambda _, i: F.array_join(F.slice("labels", i + 1, F.size("labels")), "."),
    )
    domains = inputs.sites.select(
        F.col("site_id").alias("search"),
        F.explode(F.transform("allowed_domains", F.lower)).alias("domain"),
    )
    allowed_nodes = join_small_table(
        hosts.withColumn("domain", F.explode(host_suffixes)),
        domains,
        ["domain"],
        "inner",
    )
    targets = allowed_nodes.select("url_key", "search", "node").distinct()
    links = pages.select(
        F.col("page_id").alias("parent"), F.explode("links").alias("url_key")
    )
    edges = skew_join(links, targets, ["url_key"], "inner").select(
        "search", "parent", "node"
    )

    reachable_nodes = breadth_first(seed_nodes, edges).select(
        "search", "node", "depth", "parent"
    )
    return reachable_nodes.toDF("site_id", "page_id", "depth", "parent_page_id")


def compute_pagerank(
    fetches: DataFrame, sites: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each current page's PageRank ``score`` and link counts, using only links to allowed domains."""
    pages = _get_pages_with_links(fetches)
    links = pages.select(
        "site_id", F.col("page_id").alias("source"), F.explode("links").alias("url")
    )
    allowed_links = filter_domains(links, sites).select(
        "source", F.col("url").alias("url_key")
    )
    edges = skew_join(
        allowed_links,
        pages.select("url_key", F.col("page_id").alias("target")),
        ["url_key"],
        "inner",
    )
    edges = edges.filter("source != target").select("source", "target")
    ranks = page_rank(pages.select(F.col("page_id").alias("node")), edges, iterations)
    return ranks.withColumnRenamed("node", "page_id")


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Resolve the redirect chain of each URL key whose latest fetch is a redirect.

    ``outcome`` is ``ended`` (with ``hops``, ``final_page_id`` and ``final_status`` set), ``loop``, or ``broken`` if
    a redirect has no target or the target was never fetched.
    """
    latest = materialize(
        pick_per_key(
            with_url_key(fetches.drop("html", "fetched_at")), ["url_key"], ["page_id"]
        )
    )
    redirects = latest.filter(F.col("http_status").isin(*REDIRECT_STATUSES))
    redirect_targets = redirects.withColumn("url", absolute_url("url", "redirect_to"))
    chains = follow_chains(
        redirect_targets.select(
            F.col("url_key").alias("node"), url_key("url").alias("next")
        )
    )

    destinations = latest.select(
        F.col("url_key").alias("end"), "page_id", "http_status"
    )
    resolved = skew_join_nullable(
        chains.withColumn("end", F.when(~F.col("loops"), F.col("end"))),
        destinations,
        "end",
    )
    is_resolved = F.col("page_id").isNotNull()
    return resolved.select(
        F.col("node").alias("url_key"),
        F.when(is_resolved, "ended")
        .when(F.col("loops"), "loop")
        .otherwise("broken")
        .alias("outcome"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
        F.col("page_id").alias("final_page_id"),
        F.col("http_status").alias("final_status"),
    )


def _get_pages_with_links(fetches: DataFrame) -> DataFrame:
    """Return the current pages with a ``links`` array of their distinct outbound URL keys."""
    pages = extract_records(
        usable_fetches(fetches).drop("fetched_at"),
        {"hrefs": ALL_LINKS},
        current_only=True,
    )
    absolute_urls = F.transform(
        F.array_distinct("hrefs"), lambda href: absolute_url("url", href)
    )
    links = F.array_distinct(F.transform(absolute_urls, url_key)).alias("links")
    return materialize(pages.select("url_key", "page_id", "site_id", links))
