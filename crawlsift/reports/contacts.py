"""Contact reports on ledger growth, cross-site overlap and data quality."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.addresses import find_addresses, is_address
from crawlsift.functions.text import first_of, trim_space
from crawlsift.operators.extract import extract_records
from crawlsift.operators.fields import Addresses
from crawlsift.operators.graph import connected_components
from crawlsift.operators.ordered import range_partition_rows
from crawlsift.operators.pages import usable_fetches
from crawlsift.operators.seen import with_in_ledger
from crawlsift.operators.sites import is_blocked, of_layout, with_site
from crawlsift.operators.skew import skew_join
from crawlsift.scratch import materialize


def find_cross_site_contacts(ledger: DataFrame) -> DataFrame:
    """Deduplicate emails across ledgers, ignoring ASCII case and surrounding whitespace, and list their sites."""
    lines = ledger.withColumn(
        "email", F.translate(trim_space("value"), ascii_uppercase, ascii_lowercase)
    )
    merged = (
        lines.filter(is_address(trim_space("value")))
        .groupBy("email")
        .agg(
            F.sort_array(F.collect_set("site_id")).alias("site_ids"),
            F.count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    return merged.select(
        "email",
        "site_ids",
        F.size("site_ids").alias("site_count"),
        "line_count",
        "first_line_id",
    )


def compute_daily_contact_growth(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count hits, contacts and new contacts per site and day, with the projected cumulative ledger size."""
    hits = candidates.select(
        "hit_id", "site_id", "email", F.to_date("found_at").alias("found_day")
    ).distinct()
    by_day = with_in_ledger(
        hits.groupBy("site_id", "email", "found_day").count(), ledger, "email"
    )
    is_first_day = F.col("found_day") == F.min("found_day").over(
        Window.partitionBy("site_id", "email")
    )
    daily = (
        by_day.withColumn("is_new", is_first_day & ~F.col("in_ledger"))
        .groupBy("site_id", "found_day")
        .agg(
            F.sum("count").alias("hits"),
            F.count("*").alias("contacts"),
            F.count_if("is_new").alias("new_contacts"),
        )
    )
    baseline = (
        ledger.filter(F.col("value") != "")
        .groupBy("site_id")
        .agg(F.count_distinct("value").alias("held"))
    )
    growth = F.sum("new_contacts").over(
        Window.partitionBy("site_id").orderBy("found_day")
    )
    return (
        daily.join(baseline, "site_id", "left")
        .withColumn("ledger_size", F.zeroifnull("held") + growth)
        .drop("held")
    )


def detect_contact_changes(fetches: DataFrame) -> DataFrame:
    """Return the emails ``added`` or ``removed`` between consecutive usable fetches of each URL."""
    parsed = extract_records(usable_fetches(fetches), {"addresses": Addresses("full")})
    history = range_partition_rows(
        parsed.select("url_key", "page_id", "addresses").distinct(),
        ["url_key"],
        ["page_id"],
    )
    refetched = history.with_previous("previous", "page_id", "addresses").rows.filter(
        F.col("previous").isNotNull()
    )
    added = F.array_except("addresses", "previous.addresses")
    removed = F.array_except("previous.addresses", "addresses")
    changes = F.explode(
        F.create_map(F.lit("added"), added, F.lit("removed"), removed)
    ).alias("change", "emails")
    diffs = refetched.select(
        "page_id", F.col("previous.page_id").alias("previous_page_id"), changes
    )
    return diffs.select(
        "page_id", F.explode("emails").alias("email"), "previous_page_id", "change"
    )


def find_block_list_candidates(
    fetches: DataFrame, sites: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Find emails that appear on more than one page and on at least ``min_share`` of a site's current pages."""
    pages = extract_records(
        usable_fetches(fetches), {"addresses": Addresses("alpha")}, current_only=True
    )
    # Append a null sentinel to each page's emails so the same aggregation also yields the site's page total.
    emails = pages.select(
        "site_id",
        F.explode(F.array_append("addresses", F.lit(None).cast("string"))).alias(
            "email"
        ),
    )
    counts = emails.groupBy("site_id", "email").agg(F.count("*").alias("page_count"))
    counts = materialize(counts.filter("page_count > 1"))
    totals = counts.filter(F.col("email").isNull()).select(
        "site_id", F.col("page_count").alias("site_pages")
    )
    shares = skew_join(
        counts.filter(F.col("email").isNotNull()), totals, ["site_id"], "inner"
    ).select(
        "site_id",
        "email",
        "page_count",
        (F.col("page_count") / F.col("site_pages")).alias("page_share"),
    )
    frequent_emails = with_site(
        shares.filter(F.col("page_share") >= min_share), sites, "blocked_values"
    )
    return frequent_emails.withColumn("already_blocked", is_blocked("email")).drop(
        "blocked_values"
    )


def find_truncated_ledger_values(
    fetches: DataFrame, sites: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find each ``full_address`` that a board job truncated to a ``ledger_value``.

    The repair is ``ambiguous`` if another email on the same site truncates to the same value.
    """
    boards = of_layout(usable_fetches(fetches), sites, *layouts.BOARDS)
    hits = extract_records(boards, {"addresses": Addresses("full")}).withColumn(
        "full_address", F.explode("addresses")
    )
    counts = hits.groupBy("site_id", "layout", "full_address").agg(
        F.count_distinct("page_id").alias("fetches")
    )
    matches = F.when(
        F.col("layout") == layouts.INLINE_BOARD, find_addresses("full_address", "alnum")
    )
    matches = matches.otherwise(find_addresses("full_address", "alpha"))
    emails = materialize(counts.withColumn("ledger_value", first_of(matches)))

    ambiguity_flags = emails.groupBy("site_id", "ledger_value").agg(
        (F.count("*") > 1).alias("ambiguous")
    )
    existing = with_in_ledger(ambiguity_flags, ledger, "ledger_value").filter(
        "in_ledger"
    )
    repairs = skew_join(
        emails.filter("full_address != ledger_value"),
        existing,
        ["site_id", "ledger_value"],
        "inner",
    )
    return repairs.select(
        "site_id", "full_address", "ledger_value", "fetches", "ambiguous"
    )


def cluster_contacts(candidates: DataFrame) -> DataFrame:
    """Cluster emails that are linked, directly or transitively, by co-occurrence in a page fetch.

    Each email is linked only to the minimum email in its fetch, which yields the same components as all pairs would.
    """
    fetch_key = ["site_id", "url", "found_at"]
    hits = candidates.select(*fetch_key, "email")
    bounds = (
        hits.groupBy(*fetch_key)
        .agg(F.min("email").alias("a"), F.max("email").alias("last"))
        .filter("a < last")
    )
    edges = skew_join(hits, bounds, fetch_key, "inner").select(
        "a", F.col("email").alias("b")
    )
    members = connected_components(edges).select(
        F.col("node").alias("email"), F.col("root").alias("group_email")
    )

    grouped = hits.select("email").distinct().join(members, "email", "left")
    grouped = grouped.withColumn("group_email", F.coalesce("group_email", "email"))
    with_counts = skew_join(
        grouped, members.groupBy("group_email").count(), ["group_email"]
    )
    return with_counts.select(
        "email", "group_email", (F.zeroifnull("count") + 1).alias("group_size")
    )
