"""Queries for detecting new contact values, maintaining the ledgers and reporting on their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.addresses import ADDRESS_PATTERNS
from crawlsift.operators import filters, seen
from crawlsift.queries import sql_terms as sql
from crawlsift.queries.defaults import output_folder
from crawlsift.reports import contacts
from crawlsift.sources.buckets import LedgerLayout
from crawlsift.sources.ledger import Ledger
from crawlsift.sources.store import save
from crawlsift.sources.tables import Tables

HIT_ORDER = ("found_at", "url", "pos", "hit_id")
BULK_CHECK_LAYOUT = LedgerLayout(loose_bytes=0, max_probes=0)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each value per site, with the value's hit count."""
    hits_df = (
        Tables(spark, data_dir)
        .read("contact_hits")
        .filter(F.col("email") != "")
        .distinct()
    )
    return seen.first_seen(hits_df, "email", HIT_ORDER, F.count("*").alias("hits"))


FIRST_SEEN_SQL = """
SELECT site_id, email, hit_id, url, pos, found_at, count(*) OVER (PARTITION BY site_id, email) AS hits
FROM (SELECT DISTINCT * FROM contact_hits WHERE email <> '')
QUALIFY row_number() OVER (PARTITION BY site_id, email ORDER BY found_at, url, pos, hit_id) = 1
"""


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits whose value is not on their site's block list."""
    tables = Tables(spark, data_dir)
    unblocked_df = filters.exclude_values(
        tables.read("contact_hits"), "email", tables.sites
    )
    return unblocked_df.select("hit_id", "site_id", "email").distinct()


EXCLUDE_VALUES_SQL = """
SELECT DISTINCT hit_id, site_id, email
FROM contact_hits LEFT JOIN crawl_sites USING (site_id)
WHERE NOT coalesce(list_contains(blocked_values, email), false)
"""


def new_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the unblocked values missing from their site's ledger, each with the minimum URL it was found on.

    The first run writes a bucketed ledger. All hits are then joined to it without shuffling it. Nothing is appended.
    """
    tables = Tables(spark, data_dir)
    ledger = Ledger(
        spark, f"{output_folder(spark, out_dir)}/ledger", layout=BULK_CHECK_LAYOUT
    ).start_from(tables.ledger)
    return seen.new_values(
        _read_candidate_hits(tables).select("site_id", "email", "url"),
        ledger.view(),
        "email",
    )


NEW_VALUES_SQL = f"""
SELECT c.site_id, email, min(url) AS url
FROM {sql.CANDIDATES} c ANTI JOIN {sql.LEDGER} l ON l.site_id = c.site_id AND value = email
GROUP BY ALL
"""


def label_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an audit table that labels each hit as added to the stored ledger or already present in it."""
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, out_dir)
    ledger = Ledger(spark, f"{output_dir}/ledger").start_from(tables.ledger)
    labelled_df = seen.label_seen(
        _read_candidate_hits(tables).distinct(), ledger.view(), "email", HIT_ORDER
    )
    return save(
        labelled_df.select("hit_id", "site_id", "email", "label", "in_ledger"),
        f"{output_dir}/audit",
    )


LABEL_SEEN_SQL = f"""
SELECT hit_id, site_id, email, if(NOT in_ledger AND place = 1, 'added', 'present') AS label, in_ledger
FROM (
    SELECT *, EXISTS (SELECT 1 FROM {sql.LEDGER} l WHERE l.site_id = c.site_id AND value = email) AS in_ledger,
           row_number() OVER (PARTITION BY site_id, email ORDER BY found_at, url, pos, hit_id) AS place
    FROM {sql.CANDIDATES} c
)
"""


def append_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the new, unblocked values from the hits to each site's text ledger and return the new lines."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(
        spark, f"{output_folder(spark, out_dir)}/text_ledger", "text"
    ).start_from(tables.ledger)
    return ledger.add(_read_candidate_hits(tables).select("site_id", "email"))


APPEND_LEDGER_SQL = rf"""
SELECT site_id, email FROM {sql.CANDIDATES} WHERE NOT regexp_matches(email, '[\r\n]')
EXCEPT
SELECT site_id, value FROM {sql.LEDGER}
"""


def compact_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the stored ledger, deduplicating values and dropping blank or blocked lines."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(spark, f"{output_folder(spark, out_dir)}/ledger").start_from(
        tables.ledger
    )
    return ledger.compact(tables.sites).select(
        "site_id", "value", "line_id", "repeats_dropped"
    )


COMPACT_LEDGER_SQL = f"""
SELECT site_id, value, min(line_id) AS line_id, count(*) - 1 AS repeats_dropped
FROM {sql.LEDGER} LEFT JOIN crawl_sites USING (site_id)
WHERE value <> '' AND NOT coalesce(list_contains(blocked_values, value), false)
GROUP BY ALL
"""


def cross_site_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated list of the email addresses in all ledgers, with the sites that recorded each."""
    merged_df = contacts.find_cross_site_contacts(Tables(spark, data_dir).ledger)
    return save(merged_df, f"{output_folder(spark, out_dir)}/contacts")


CROSS_SITE_CONTACTS_SQL = f"""
SELECT lower(address) AS email, list_sort(list(DISTINCT site_id)) AS site_ids,
       count(DISTINCT site_id)::INT AS site_count, count(*) AS line_count, min(line_id) AS first_line_id
FROM (SELECT *, trim(value, {sql.WHITESPACE}) AS address FROM ledger_lines)
WHERE regexp_full_match(address, '{ADDRESS_PATTERNS["full"]}')
GROUP BY ALL
"""


def daily_contact_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and new contact counts per site and day, with the projected cumulative ledger size."""
    tables = Tables(spark, data_dir)
    return contacts.compute_daily_contact_growth(
        _read_candidate_hits(tables), tables.ledger
    )


DAILY_CONTACT_GROWTH_SQL = f"""
WITH marked AS (
    SELECT site_id, email, found_at::DATE AS found_day,
           found_day = min(found_at::DATE) OVER (PARTITION BY site_id, email)
           AND NOT EXISTS (SELECT 1 FROM {sql.LEDGER} l WHERE l.site_id = c.site_id AND value = email) AS is_new
    FROM {sql.CANDIDATES} c
), days AS (
    SELECT site_id, found_day, count(*) AS hits, count(DISTINCT email) AS contacts,
           count(DISTINCT email) FILTER (is_new) AS new_contacts
    FROM marked GROUP BY ALL
)
SELECT *, ((SELECT count(DISTINCT value) FROM {sql.LEDGER} l WHERE l.site_id = days.site_id AND value <> '')
           + sum(new_contacts) OVER (PARTITION BY site_id ORDER BY found_day))::BIGINT AS ledger_size
FROM days
"""


def contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses added to or removed from a page between two fetches."""
    return contacts.detect_contact_changes(Tables(spark, data_dir).fetches)


def block_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely block list entries: email addresses that appear on at least half of a site's current pages."""
    tables = Tables(spark, data_dir)
    return contacts.find_block_list_candidates(tables.fetches, tables.sites)


def repair_truncated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full email addresses for ledger values truncated by the short patterns. Does not modify the ledger."""
    tables = Tables(spark, data_dir)
    return contacts.find_truncated_ledger_values(
        tables.fetches, tables.sites, tables.ledger
    )


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster email addresses that co-occur on pages and so likely belong to the same employer or agency."""
    return contacts.cluster_contacts(_read_candidate_hits(Tables(spark, data_dir)))


def _read_candidate_hits(tables: Tables) -> DataFrame:
    return filters.candidate_hits(tables.read("contact_hits"), tables.sites)
