"""Posting reports: the posting catalog, posting lifetimes and an audit of listing dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.selections import extract_plain_title
from crawlsift.functions.text import first_of
from crawlsift.functions.urls import absolute_url
from crawlsift.layouts import row_date
from crawlsift.operators.extract import explode_rows, extract_records
from crawlsift.operators.fields import Addresses, Values, read_fields
from crawlsift.operators.filters import filter_domains
from crawlsift.operators.pages import current_pages, usable_fetches, with_url_key
from crawlsift.operators.pairs import zip_lists
from crawlsift.operators.sites import is_blocked, of_layout, with_site
from crawlsift.plans.listings import (
    PAIRED_FIELDS,
    PAIRED_LAYOUTS,
    layout_conditions,
    layout_rows,
    paired_lists,
    row_fields,
)
from crawlsift.scratch import materialize_parsed


def build_posting_catalog(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per site and on-site posting listed on a current page.

    ``listings`` counts the pages that list the posting, and ``date_text`` comes from the latest of them. ``title``
    and the first unblocked ``email`` come from the posting's detail page, if it is stored.
    """
    fields = {
        **row_fields(),
        "titles": Values("//title/text()"),
        "addresses": Addresses("full"),
    }
    with_titles = with_site(usable_fetches(fetches), sites, "layout").withColumn(
        "title", extract_plain_title(F.col("html"))
    )
    field_conditions = layout_conditions() | {fields["titles"]: F.col("title").isNull()}
    pages = materialize_parsed(
        read_fields(with_titles, fields, field_conditions, current_pages)
    )

    listings = pages.select("site_id", "page_id", "url", layout_rows().alias("rows"))
    links = explode_rows(listings, "rows").withColumn(
        "url", absolute_url("url", "href")
    )
    listing_stats = (
        with_url_key(filter_domains(links, sites))
        .groupBy("site_id", "url_key")
        .agg(
            F.count_distinct("page_id").alias("listings"),
            F.max_by("date_text", F.struct("page_id", "pos")).alias("date_text"),
        )
    )
    postings = pages.select(
        "url_key",
        "page_id",
        F.coalesce("title", first_of("titles")).alias("title"),
        "addresses",
    )
    catalog = with_site(
        listing_stats.join(postings, "url_key", "left"), sites, "blocked_values"
    )
    email = first_of(F.filter("addresses", lambda address: ~is_blocked(address))).alias(
        "email"
    )
    return catalog.select(
        "site_id", "url_key", "listings", "date_text", "page_id", "title", email
    )


def compute_posting_lifetimes(listing_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate daily listing rows per posting: first and last seen, frequency, best rank and distinct date count."""
    links = with_site(listing_rows.filter(F.col("href").isNotNull()), sites, "layout")
    observations = with_url_key(
        links.withColumns(
            {"url": absolute_url("url", "href"), "shown": row_date("date_text")}
        )
    )
    return observations.groupBy("site_id", "url_key").agg(
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.to_date("seen_at")).alias("days_seen"),
        F.min("pos").alias("best_pos"),
        F.count_distinct("shown").alias("dates_shown"),
    )


def audit_date_pairing(
    fetches: DataFrame, sites: DataFrame, target_date: Column
) -> DataFrame:
    """Return the links whose ``paired_date``, matched by position, differs from the ``own_date`` in their row.

    ``effect`` is ``lost`` or ``gained`` if the mismatch drops or adds the posting in the run for ``target_date``,
    and ``none`` otherwise.
    """
    fields = {**PAIRED_FIELDS, **row_fields(*PAIRED_LAYOUTS)}
    pages = of_layout(
        extract_records(usable_fetches(fetches), fields, current_only=True),
        sites,
        *PAIRED_LAYOUTS,
    )
    rows_by_method = F.create_map(
        F.lit("paired"),
        zip_lists("href", "date_text"),
        F.lit("own"),
        layout_rows(*PAIRED_LAYOUTS),
    )
    extracted = pages.withColumns(paired_lists()).select(
        "page_id", "layout", F.explode(rows_by_method).alias("reading", "rows")
    )
    links = (
        explode_rows(extracted, "rows")
        .filter(F.col("href").isNotNull())
        .withColumn("shown", row_date("date_text"))
    )

    def get_last_date(method: str) -> Column:
        return F.max_by(
            "shown", F.when(F.col("reading") == method, F.col("pos"))
        ).alias(f"{method}_date")

    dates = links.groupBy("page_id", "href").agg(
        get_last_date("paired"), get_last_date("own")
    )
    paired_date = F.col("paired_date")
    own_date = F.col("own_date")
    effect = (
        F.when(own_date == target_date, "lost")
        .when(paired_date == target_date, "gained")
        .otherwise("none")
    )
    return dates.filter(~paired_date.eqNullSafe(own_date)).withColumn("effect", effect)
