"""Partition and sort pages by host, so that a job for a few sites reads only their files.

A page's partition, ``host_shard``, is a hash bucket of the last two labels of its host. A domain and its subdomains
therefore share a partition, and the partition count stays bounded regardless of the number of domains. Within each
partition, pages are sorted by ``host_key``, the reversed host, which turns a domain filter into a prefix predicate
that Parquet can evaluate against each row group's min/max statistics.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.text import ColumnOrName
from crawlsift.functions.urls import url_host
from crawlsift.operators.skew import MAX_RANGES

HOST_COLUMNS = ("host_shard", "host_key")
HOST_SCHEMA = "host_key string, host_shard int"
SHARD_LABELS, SHARDS, NO_HOST = 2, 256, -1


def arrange_by_host(
    pages: DataFrame, *folders: str, url: ColumnOrName = "url"
) -> DataFrame:
    """Add the host columns, then rebalance and sort pages for a write partitioned by ``folders`` and ``host_shard``.

    Adaptive query execution splits large shards into evenly sized tasks and coalesces small ones.
    """
    host_exprs = {
        "host_key": F.coalesce(_reverse_host(url_host(url)), F.lit("")),
        "host_shard": _shard(url_host(url)),
    }
    rebalanced = pages.withColumns(host_exprs).hint("rebalance", *folders, "host_shard")
    return rebalanced.sortWithinPartitions(*folders, *HOST_COLUMNS)


def prune_by_domain(pages: DataFrame, domains: DataFrame) -> DataFrame:
    """Prune partitions and row groups that contain no pages for any ``domain`` in ``domains``.

    Pages without a host are always kept, and other non-matching pages may remain. If ``pages`` lacks the host
    columns, it is returned unchanged.
    """
    if not set(HOST_COLUMNS) <= set(pages.columns):
        return pages
    domain = F.col("domain")
    # A domain with fewer than SHARD_LABELS labels can have subdomains in any shard.
    is_single_shard = F.regexp_count(domain, F.lit(r"\.")) >= SHARD_LABELS - 1
    shards = [
        row[0]
        for row in domains.select(F.when(is_single_shard, _shard(domain)))
        .distinct()
        .collect()
    ]
    if None not in shards:
        pages = pages.filter(F.col("host_shard").isin(NO_HOST, *shards))
    prefixes = [
        row[0]
        for row in domains.select(_reverse_host(domain)).distinct().take(MAX_RANGES + 1)
    ]
    if len(prefixes) <= MAX_RANGES:
        pages = pages.filter(
            reduce(
                operator.or_,
                map(F.col("host_key").startswith, prefixes),
                F.col("host_key") == "",
            )
        )
    return pages


def _reverse_host(host: Column) -> Column:
    return F.reverse(F.concat(F.lit("."), host))


def _shard(host: Column) -> Column:
    shard = F.pmod(F.hash(F.substring_index(host, ".", -SHARD_LABELS)), F.lit(SHARDS))
    return F.when(host.isNotNull(), shard).otherwise(NO_HOST)
