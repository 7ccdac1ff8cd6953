"""Filter stored fetches to a crawl's scope by URL, before any HTML is parsed."""

import operator
from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.urls import url_host
from crawlsift.operators import skew
from crawlsift.operators.pages import with_url_key
from crawlsift.operators.sites import with_allowed
from crawlsift.scratch import materialize
from crawlsift.sources.hosts import prune_by_domain


class CrawlScope(NamedTuple):
    """The ``fetches`` in scope for any site, with predicates to filter by layout (``of_layout``) or site (``of_sites``)."""

    fetches: DataFrame
    of_layout: Callable[[str], Column]
    of_sites: Callable[[Collection[int]], Column]

    def of_any(self, layouts_or_site_ids: Collection[str | int]) -> Column:
        """Return a predicate for fetches in scope for any of the given layouts or site IDs."""
        layouts = sorted(item for item in layouts_or_site_ids if isinstance(item, str))
        predicates = [self.of_layout(layout) for layout in layouts]
        if site_ids := set(layouts_or_site_ids).difference(layouts):
            predicates.append(self.of_sites(site_ids))
        return reduce(operator.or_, predicates, F.lit(False))


def filter_to_scope(
    fetches_df: DataFrame, sites_df: DataFrame, starts_df: DataFrame
) -> CrawlScope:
    """Keep fetches that are on an allowed domain, are on the host of a start URL, or have no host.

    A short domain list is inlined in the query plan. A long one is joined to the suffixes of the fetched hosts.
    """
    allowed_df = sites_df.select(
        F.explode(F.transform("allowed_domains", F.lower)).alias("domain"),
        "layout",
        "site_id",
    )
    offsite_hosts_df = (
        with_allowed(starts_df, sites_df)
        .filter("NOT allowed")
        .select("host", "layout", "site_id")
    )
    domains_df = allowed_df.union(offsite_hosts_df).dropna().distinct()
    domain_rows = domains_df.take(skew.INLINE_VALUES + 1)
    if len(domain_rows) > skew.INLINE_VALUES:
        domains_df = materialize(domains_df)
        return _join_on_host_suffix(prune_by_domain(fetches_df, domains_df), domains_df)

    def of_layout(layout: str) -> Column:
        return _is_on_any_domain(
            {row.domain for row in domain_rows if row.layout == layout}
        )

    def of_sites(site_ids: Collection[int]) -> Column:
        return _is_on_any_domain(
            {row.domain for row in domain_rows if row.site_id in site_ids}
        )

    scoped_df = prune_by_domain(fetches_df, domains_df).filter(
        _is_on_any_domain({row.domain for row in domain_rows})
    )
    return CrawlScope(scoped_df, of_layout, of_sites)


def start_fetches(
    fetches_df: DataFrame, starts_df: DataFrame, current_only: bool
) -> DataFrame:
    """Filter usable fetches to start URLs by their ``url_key``. With ``current_only``, keep the latest per URL.

    The start URLs are applied as a scan filter, so the HTML of other fetches is never compared or shuffled.
    """
    keys_df = with_url_key(starts_df).select("url_key")
    filtered_df = skew.narrow_to(fetches_df, keys_df, ["url_key"])
    if filtered_df is fetches_df:
        filtered_df = skew.skew_join(
            fetches_df, keys_df.distinct(), ["url_key"], "left_semi"
        )
    return (
        skew.pick_per_key(filtered_df, ["url_key"], ["page_id"])
        if current_only
        else filtered_df
    )


def _is_on_any_domain(domains: Collection[str]) -> Column:
    def matches_suffix(dot_count: int) -> Column:
        same_depth_domains = sorted(
            domain for domain in domains if domain.count(".") == dot_count
        )
        return _host_suffix(url_host("url"), F.lit(dot_count + 1)).isin(
            same_depth_domains
        )

    dot_counts = sorted({domain.count(".") for domain in domains})
    return reduce(
        operator.or_, [*map(matches_suffix, dot_counts), url_host("url").isNull()]
    )


def _join_on_host_suffix(fetches_df: DataFrame, domains_df: DataFrame) -> CrawlScope:
    """Match hosts to domains, reading only URLs. Joins one row per host, so nested domains cannot duplicate pages."""
    hosts_df = fetches_df.select(url_host("url").alias("host")).distinct()
    label_counts = F.sequence(F.lit(1), F.regexp_count("host", F.lit(r"\.")) + 1)
    suffixes = F.transform(
        label_counts, lambda label_count: _host_suffix(F.col("host"), label_count)
    )
    joined_df = skew.join_small_table(
        hosts_df.withColumn("domain", F.explode_outer(suffixes)), domains_df, ["domain"]
    )
    by_host = joined_df.filter("layout IS NOT NULL OR host IS NULL").groupBy(
        F.xxhash64("host").alias("_host")
    )
    lookup_df = by_host.agg(
        F.collect_set("layout").alias("_layouts"),
        F.collect_set("site_id").alias("_sites"),
    )
    host = url_host("url")
    scoped_df = skew.join_small_table(
        fetches_df.withColumn("_host", F.xxhash64(host)),
        materialize(lookup_df),
        ["_host"],
        "inner",
    )
    return CrawlScope(
        scoped_df.drop("_host"),
        lambda layout: F.array_contains("_layouts", layout) | host.isNull(),
        lambda site_ids: F.exists(
            "_sites", lambda site_id: site_id.isin(sorted(site_ids))
        )
        | host.isNull(),
    )


def _host_suffix(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)
