"""Apply per-site settings to DataFrames with a ``site_id`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.text import ColumnOrName, as_column
from crawlsift.functions.urls import host_in_domains, url_host
from crawlsift.operators.skew import join_small_table

# Either the site definitions or a literal list that applies to all rows.
ListSource = DataFrame | Sequence[str]


def with_site(df: DataFrame, sites: DataFrame, *settings: str) -> DataFrame:
    """Add the given columns from each row's site definition. They are null for unknown sites."""
    return join_small_table(df, sites.select("site_id", *settings), ["site_id"])


def with_list(df: DataFrame, source: ListSource, setting: str) -> DataFrame:
    """Add a list setting, such as ``allowed_domains``, from the site definitions or a literal list."""
    if isinstance(source, DataFrame):
        return with_site(df, source, setting)
    return df.withColumn(setting, F.lit(list(source)).cast("array<string>"))


def of_layout(df: DataFrame, sites: DataFrame, *layouts: str) -> DataFrame:
    """Add each site's ``layout`` and filter to the given layouts."""
    return with_site(df, sites, "layout").filter(F.col("layout").isin(*layouts))


def with_allowed(
    df: DataFrame, domains: ListSource, url: ColumnOrName = "url"
) -> DataFrame:
    """Add the URL's ``host`` and an ``allowed`` flag that is true for the site's domains and their subdomains."""
    with_host_df = with_list(
        df.withColumn("host", url_host(url)), domains, "allowed_domains"
    )
    return with_host_df.withColumn(
        "allowed", host_in_domains("host", "allowed_domains")
    ).drop("allowed_domains")


def is_blocked(value: ColumnOrName) -> Column:
    """Check whether a value is in the row's ``blocked_values`` list. A null list blocks nothing."""
    return F.coalesce(
        F.array_contains("blocked_values", as_column(value)), F.lit(False)
    )
