"""Queries that extract values, markup, rows, links and email addresses from stored pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions import pagers
from crawlsift.functions.addresses import (
    ADDRESS_PATTERNS,
    ADDRESS_REGEXES,
    searchable_markup,
)
from crawlsift.functions.dates import ISO_DATE, LABELLED_TOKEN, SLASH_DATE
from crawlsift.functions.text import first_of, extract_matches
from crawlsift.operators import extract, filters, pairs
from crawlsift.operators.extract import ALL_LINKS, Extraction
from crawlsift.operators.fields import Addresses
from crawlsift.operators.pages import is_usable, usable_fetches
from crawlsift.operators.sites import of_layout, with_allowed
from crawlsift.operators.skew import deduplicate_by_key, repartition_if_few_splits
from crawlsift.operators.skew import parallelize_scan
from crawlsift.plans import listings
from crawlsift.sources.tables import Tables

TITLE = "//title/text()"
POSTED_TIMES = (layouts.POSTED_TIME, layouts.POSTED_TIME_FALLBACK)

VALUE_PATHS = {
    "city": layouts.CITY_LINKS,
    "query": layouts.SEARCH_BOX,
    "result": layouts.UNDATED_LINKS,
    "pager": layouts.PAGED_PAGER,
    "form": layouts.FORM_VALUES,
}
MARKUP_PATHS = {
    "type": '//span[@id="lblJurisdictionType"]',
    "contact": '//span[@id="lblContact"]/p',
}
EXTRACTIONS = {
    "range": Extraction(layouts.SEARCH_RANGE, r"\d+"),
    "date": Extraction(layouts.PAGED_DATES, SLASH_DATE),
    "labelled": Extraction(layouts.DATED_DATES, LABELLED_TOKEN, group=1),
    "address": Extraction(layouts.INLINE_TEXTS, ADDRESS_REGEXES["alnum"]),
}
ARTICLE_PATHS = {
    "titles": TITLE,
    "headings": "//article/h1/text()",
    "menu_links": "//nav/ul/li/a/@href",
    "adverts": '//div[@class="ad"]/text()',
}
# Links to directory entries, board postings and classified postings.
CONTENT_LINKS = (r"/jur_detail\.aspx\?id", r"/job/\d+", r"/tlg/\d+\.html")


def normalize_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored page as well-formed XML, with its title and distinct link count."""
    tables = Tables(spark, data_dir)

    def read_deduped(source: str) -> DataFrame:
        pages_df = repartition_if_few_splits(
            tables.read(source), deduplicate_by_key(tables.read(source), "page_id")
        )
        return pages_df.select("page_id", "html", F.lit(source).alias("source"))

    xml_df = extract.normalize_html(
        read_deduped("crawl_pages").union(read_deduped("pages")),
        titles=TITLE,
        links=ALL_LINKS,
    )
    distinct_links = F.when(
        F.col("xml").isNotNull(), F.size(F.array_distinct("links"))
    ).alias("distinct_links")
    return xml_df.select(
        "source", "page_id", "xml", first_of("titles").alias("title"), distinct_links
    )


def select_values(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = VALUE_PATHS
) -> DataFrame:
    """Return every value selected by each named XPath on the current pages."""
    values_df = extract.select_values(
        _read_usable_fetches(spark, data_dir), paths, current_only=True
    )
    return values_df.select("page_id", "field", "pos", "value")


def select_markup(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = MARKUP_PATHS
) -> DataFrame:
    """Return the outer HTML of every element selected by each named XPath on the current pages."""
    elements_df = extract.select_markup(
        _read_usable_fetches(spark, data_dir), paths, current_only=True
    )
    return elements_df.select(
        "page_id", "field", "pos", "markup", "inner_text", "child_count"
    )


def select_matches(
    spark: SparkSession,
    data_dir: str,
    extractions: Mapping[str, Extraction] = EXTRACTIONS,
) -> DataFrame:
    """Extract pager numbers, dates and inline email addresses by regex from selected nodes of the current pages."""
    matches_df = extract.select_matches(
        _read_usable_fetches(spark, data_dir), extractions, current_only=True
    )
    return matches_df.select("page_id", "field", "pos", "value")


def select_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each current classified posting's date text from its third paragraph, falling back to the second."""
    pages_df = extract.select_fallback(
        _read_usable_fetches(spark, data_dir),
        "posted_text",
        POSTED_TIMES,
        ISO_DATE,
        current_only=True,
    )
    return pages_df.select("page_id", "posted_text").dropna()


def extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link and date of each row on the current listing pages, flagging rows beyond the page's limit."""
    return listings.listing_rows(
        _read_usable_fetches(spark, data_dir), Tables(spark, data_dir).sites
    )


def extract_records(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = ARTICLE_PATHS
) -> DataFrame:
    """Return one record per row of the ``pages`` table, with an array column for each named XPath."""
    return extract.extract_records(
        Tables(spark, data_dir).read_for_parsing("pages"), paths
    )


def extract_links(
    spark: SparkSession, data_dir: str, allow: Sequence[str] = CONTENT_LINKS
) -> DataFrame:
    """Return each current page's distinct absolute links that match a pattern, flagging those its site may follow."""
    links_df = extract.extract_links(
        _read_usable_fetches(spark, data_dir), allow, current_only=True
    )
    return with_allowed(links_df, Tables(spark, data_dir).sites, "link").select(
        "page_id", "link", "pos", "allowed"
    )


def extract_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every email address from the usable fetches and the documents, using each of the three patterns."""
    tables = Tables(spark, data_dir)

    def find_emails(source: str, texts_df: DataFrame) -> DataFrame:
        emails_df = extract.extract_emails(
            texts_df.toDF("source_id", "text"), "text", list(ADDRESS_PATTERNS)
        )
        return emails_df.select(
            F.lit(source).alias("source"), "source_id", "pattern", "pos", "email"
        )

    page_emails_df = find_emails(
        "crawl_pages",
        tables.fetches.filter(is_usable()).select("page_id", searchable_markup("html")),
    )
    return page_emails_df.distinct().union(
        find_emails("documents", tables.read_for_parsing("documents"))
    )


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first form value, email address and posted date of each current page that has any of them."""
    primary_path, fallback_path = POSTED_TIMES
    fields = {
        "form_value": layouts.FORM_VALUES,
        "email": Addresses("alpha"),
        "third": primary_path,
        "second": fallback_path,
    }
    pages_df = extract.extract_records(
        _read_usable_fetches(spark, data_dir), fields, current_only=True
    )
    dated_df = pages_df.withColumn(
        "posted_text", extract_matches(F.concat("third", "second"), ISO_DATE)
    )
    output_columns = ["form_value", "email", "posted_text"]
    return filters.first_match(dated_df, *output_columns).select(
        "page_id", *output_columns
    )


def require_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current pages that contain an email address, with the distinct count in ``addresses``."""
    pages_df = extract.extract_records(
        _read_usable_fetches(spark, data_dir),
        {"addresses": Addresses("alpha")},
        current_only=True,
    )
    return filters.require_match(pages_df, "addresses").select(
        "page_id", "url", F.size("addresses").alias("addresses")
    )


def pager_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the result total, range length or last page number from each current page that has a pager."""
    paths = {
        "total": layouts.SEARCH_TOTAL,
        "range": layouts.SEARCH_RANGE,
        "last": layouts.PAGED_PAGER,
    }
    pages_df = filters.require_match(
        extract.extract_records(
            _read_usable_fetches(spark, data_dir), paths, current_only=True
        ),
        *paths
    )
    counts_df = pages_df.select(
        "page_id", *(pagers.pager_count(kind, kind) for kind in paths)
    )
    return counts_df.toDF("page_id", "total", "range_length", "last_page")


def zip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the links and dates of each current paged or dated result page by position, as the board jobs do."""
    pages_df = extract.extract_records(
        _read_usable_fetches(spark, data_dir), listings.PAIRED_FIELDS, current_only=True
    )
    boards_df = of_layout(
        pages_df, Tables(spark, data_dir).sites, *listings.PAIRED_LAYOUTS
    )
    arrays_df = boards_df.withColumns(listings.paired_lists()).select(
        "page_id", "href", "date_text"
    )
    return pairs.zip_columns(arrays_df, "href", "date_text")


def _read_usable_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_fetches(
        parallelize_scan(Tables(spark, data_dir).fetches, "page_id")
    ).drop("fetched_at")
