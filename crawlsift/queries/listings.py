"""Queries that parse dates, resolve links and route the listing rows extracted from result pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions import dates, urls
from crawlsift.operators import filters, pairs
from crawlsift.operators.extract import extract_records
from crawlsift.operators.pages import usable_fetches
from crawlsift.operators.sites import of_layout, with_site
from crawlsift.plans import classifieds
from crawlsift.plans.classifieds import Classifieds
from crawlsift.plans.listings import with_row_dates
from crawlsift.queries import sql_terms as sql
from crawlsift.queries.defaults import DAYS_BACK, RUN_DATE, TARGET_DAY
from crawlsift.sources.tables import Tables

ROW_KEY = ("listing_id", "pos")

_DATED_ROWS_SQL = rf"""
tokens AS (
    SELECT DISTINCT r.*, layout, CASE
        WHEN layout = 'classifieds'
            THEN trim(regexp_replace(date_text, '[' || {sql.WHITESPACE} || ']+', ' ', 'g'), ' ')
        WHEN layout = 'dated_board' THEN nullif(regexp_extract(date_text, '\w+:\D([A-Za-z0-9-]+)', 1), '')
        WHEN layout IN ('paged_board', 'inline_board')
            THEN nullif(regexp_extract(date_text, '\d{{1,2}}/\d{{1,2}}/\d{{4}}'), '')
    END AS token
    FROM listing_rows r LEFT JOIN crawl_sites USING (site_id)
), dated AS (
    SELECT *, CASE
        WHEN layout = 'classifieds' AND regexp_full_match(token, '[A-Za-z]{{3}} \d\d?')
            THEN try_strptime('2000 ' || token, '%Y %b %d')
        WHEN layout = 'dated_board' AND regexp_full_match(token, '\d\d?-[A-Za-z]{{3}}-\d{{4}}')
            THEN try_strptime(token, '%d-%b-%Y')
        WHEN layout IN ('paged_board', 'inline_board') THEN try_strptime(token, '%m/%d/%Y')
    END::DATE AS shown
    FROM tokens
)"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing row's date into components and render it in the layout's report format."""
    date_columns = ["token", "posted_year", "posted_month", "posted_day", "formatted"]
    return with_row_dates(_rows(spark, data_dir, "date_text")).select(
        *ROW_KEY, *date_columns
    )


PARSE_DATES_SQL = f"""
WITH {_DATED_ROWS_SQL}
SELECT listing_id, pos, token, if(layout = 'classifieds', NULL, year(shown))::INT AS posted_year,
       month(shown)::INT AS posted_month, day(shown)::INT AS posted_day, CASE layout
           WHEN 'classifieds' THEN strftime(shown, '%b %d')
           WHEN 'paged_board' THEN strftime(shown, '%m.%d.%Y')
           WHEN 'dated_board' THEN strftime(shown, '%d-%b-%Y')
           WHEN 'inline_board' THEN strftime(shown, '%m/%d/%Y')
       END AS formatted
FROM dated
"""


def filter_on_date(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Return the listing rows that match the target date under each comparison mode."""
    tables = Tables(spark, data_dir)
    target = dates.target_date(run_date, days_back)
    rows = with_site(tables.read("listing_rows"), tables.sites, "layout")
    # The month_day matches are a superset of the other modes' matches, so one pass covers all three.
    matched = filters.filter_on_date(
        rows, "date_text", layouts.DATE_STYLES, target, "month_day"
    )
    modes = [
        F.when(filters.falls_on("date_text", layouts.DATE_STYLES, target, mode), mode)
        for mode in ("date", "text")
    ]
    compare_mode = F.explode(
        F.array_compact(F.array(F.lit("month_day"), *modes))
    ).alias("compare_mode")
    return matched.select(compare_mode, *ROW_KEY, "href", "date_text").distinct()


FILTER_ON_DATE_SQL = f"""
WITH {_DATED_ROWS_SQL}
SELECT compare_mode, listing_id, pos, href, date_text
FROM dated JOIN (VALUES ('date'), ('month_day'), ('text')) modes(compare_mode) ON CASE compare_mode
    WHEN 'date' THEN shown = DATE '2024-02-28'
    WHEN 'month_day' THEN month(shown) = 2 AND day(shown) = 28
    ELSE token = CASE layout
        WHEN 'classifieds' THEN 'Feb 28' WHEN 'dated_board' THEN '28-Feb-2024' ELSE '02/28/2024'
    END
END
"""


def route_by_date(
    spark: SparkSession, data_dir: str, day: date = TARGET_DAY
) -> DataFrame:
    """Route classifieds rows by date (target day, other day or unparseable) and return each row's next URL."""
    rows = _rows(
        spark, data_dir, "url", "href", "date_text", layout=layouts.CLASSIFIEDS
    )
    return (
        Classifieds().route_rows(rows, F.lit(day)).select(*ROW_KEY, "route", "next_url")
    )


def recover_dates(
    spark: SparkSession, data_dir: str, day: date = TARGET_DAY
) -> DataFrame:
    """Recover unparseable classifieds row dates from the posting pages and check them against ``day``."""
    tables = Tables(spark, data_dir)
    job = Classifieds()
    routed = job.route_rows(
        _rows(spark, data_dir, "url", "href", "date_text", layout=job.layout),
        F.lit(day),
    )
    postings = extract_records(
        usable_fetches(tables.fetches), job.posting_fields, current_only=True
    )
    recovered = classifieds.recover_dates(routed, postings, tables.sites, F.lit(day))
    return recovered.select(*ROW_KEY, "page_id", "posted_date", "outcome")


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links within each listing, keeping the last occurrence's date and an occurrence count."""
    rows = (
        Tables(spark, data_dir)
        .read("listing_rows")
        .select("listing_id", "href", "pos", "date_text")
        .distinct()
    )
    return pairs.last_per_key(rows, "href", within=["listing_id"])


LAST_PER_KEY_SQL = """
SELECT listing_id, href, max(pos) AS pos, last(date_text ORDER BY pos) AS date_text, count(DISTINCT pos) AS occurrences
FROM listing_rows
WHERE href IS NOT NULL
GROUP BY listing_id, href
"""


def limit_rows(
    spark: SparkSession, data_dir: str, limit: int = layouts.INLINE_BLOCK_LIMIT
) -> DataFrame:
    """Return the first ``limit`` rows of each listing, defaulting to the inline-board job's limit."""
    rows = filters.limit_rows(Tables(spark, data_dir).read("listing_rows"), limit)
    return rows.select(*ROW_KEY, "href", "date_text").distinct()


LIMIT_ROWS_SQL = (
    "SELECT DISTINCT listing_id, pos, href, date_text FROM listing_rows WHERE pos <= 30"
)


def absolute_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing row's link to an absolute URL."""
    rows = _rows(spark, data_dir, "url", "href").filter(F.col("href").isNotNull())
    return rows.select(*ROW_KEY, urls.absolute_url("url", "href").alias("link"))


def reply_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply form URL for each classifieds row, or null if the link has no host."""
    rows = _rows(spark, data_dir, "url", "href", layout=layouts.CLASSIFIEDS).filter(
        F.col("href").isNotNull()
    )
    return rows.select(*ROW_KEY, urls.reply_url("url", "href").alias("reply_url"))


def labelled_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the token after the label in each listing row's date text, dropping rows without one."""
    rows = Tables(spark, data_dir).read("listing_rows")
    return (
        rows.select(*ROW_KEY, dates.labelled_value("date_text").alias("value"))
        .dropna()
        .distinct()
    )


LABELLED_VALUE_SQL = r"""
SELECT DISTINCT listing_id, pos, regexp_extract(date_text, '\w+:\D([A-Za-z0-9-]+)', 1) AS value
FROM listing_rows
WHERE value <> ''
"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posted date and age in days as of ``seen_at`` for each listing row with a full date."""
    layouts_with_year = [
        layout for layout, style in layouts.DATE_STYLES.items() if style.has_year
    ]
    rows = _rows(spark, data_dir, "date_text", "seen_at").filter(
        F.col("layout").isin(layouts_with_year)
    )
    dated = rows.withColumn("posted_date", layouts.row_date("date_text")).dropna(
        subset=["posted_date"]
    )
    return dated.select(
        *ROW_KEY,
        "posted_date",
        F.datediff(F.to_date("seen_at"), "posted_date").alias("age_days"),
    )


PARSE_DATE_SQL = f"""
WITH {_DATED_ROWS_SQL}
SELECT listing_id, pos, shown AS posted_date, (seen_at::DATE - shown)::INT AS age_days
FROM dated
WHERE shown IS NOT NULL AND layout <> 'classifieds'
"""


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the day each dated listing was seen using its layout's date style."""
    styles = layouts.DATE_STYLES.items()
    formatted = filters.by_layout(
        {
            layout: dates.format_date("seen_day", style.padded)
            for layout, style in styles
        }
    )
    return (
        _read_listing_days(spark, data_dir)
        .select("listing_id", "seen_day", formatted.alias("written"))
        .dropna()
        .distinct()
    )


FORMAT_DATE_SQL = """
SELECT DISTINCT listing_id, seen_at::DATE AS seen_day, CASE layout
    WHEN 'classifieds' THEN strftime(seen_at, '%b %d')
    WHEN 'dated_board' THEN strftime(seen_at, '%d-%b-%Y')
    ELSE strftime(seen_at, '%m/%d/%Y')
END AS written
FROM listing_rows JOIN crawl_sites USING (site_id)
WHERE layout IN ('classifieds', 'paged_board', 'dated_board', 'inline_board')
"""


def target_date(
    spark: SparkSession, data_dir: str, days_back: int = DAYS_BACK
) -> DataFrame:
    """Compute each listing's target date, using the day it was seen as the run date."""
    target_day = dates.target_date(F.col("seen_day"), days_back).alias("target_day")
    return (
        _read_listing_days(spark, data_dir)
        .select("listing_id", "seen_day", target_day)
        .distinct()
    )


TARGET_DATE_SQL = "SELECT DISTINCT listing_id, seen_at::DATE AS seen_day, seen_day - 2 AS target_day FROM listing_rows"


def _rows(
    spark: SparkSession, data_dir: str, *columns: str, layout: str | None = None
) -> DataFrame:
    """Read distinct listing rows with the given columns and their ``layout``, optionally filtered to one layout."""
    tables = Tables(spark, data_dir)
    rows = tables.read("listing_rows").select(*ROW_KEY, "site_id", *columns)
    return (
        of_layout(rows, tables.sites, layout)
        if layout
        else with_site(rows, tables.sites, "layout")
    ).distinct()


def _read_listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_site(tables.read("listing_rows"), tables.sites, "layout").withColumn(
        "seen_day", F.to_date("seen_at")
    )
