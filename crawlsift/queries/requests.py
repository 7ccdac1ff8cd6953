"""Queries that build, filter and merge requests, and match them to stored pages."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions import urls
from crawlsift.operators import filters, links, paginate
from crawlsift.operators.extract import extract_from
from crawlsift.operators.fields import Field
from crawlsift.operators.pages import current_pages, usable_fetches
from crawlsift.operators.sites import of_layout, with_allowed, with_site
from crawlsift.operators.skew import explode_choices
from crawlsift.plans.boards import PagedBoard
from crawlsift.plans.classifieds import Classifieds
from crawlsift.plans.crawl import Crawl, Days
from crawlsift.queries import sql_terms as sql
from crawlsift.queries.defaults import TARGET_DAY
from crawlsift.scratch import materialize
from crawlsift.sources.tables import Tables


def seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each site's seed URLs from its URL templates and the keywords."""
    tables = Tables(spark, data_dir)
    templates = with_site(tables.read("start_urls"), tables.sites, "layout")
    return links.seed_urls(templates, tables.read("keywords"), layouts.keyword_space())


SEED_URLS_SQL = """
SELECT site_id, url, min(keyword) AS keyword
FROM (
    SELECT site_id, keyword, coalesce(
        replace(url_template, '{}', replace(keyword, ' ', if(layout = 'paged_board', '%20', '+'))), url_template
    ) AS url
    FROM start_urls LEFT JOIN crawl_sites USING (site_id) LEFT JOIN keywords ON contains(url_template, '{}')
    WHERE keyword IS NOT NULL OR NOT contains(url_template, '{}')
)
GROUP BY ALL
"""


def expand_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search request per classifieds city and keyword, with ``allowed`` and ``stored`` flags."""
    job = Classifieds()
    crawl = Crawl.read(
        Tables(spark, data_dir).crawl_inputs, [job.city_links], all_hosts=True
    )
    searches = (
        job.city_searches(crawl)
        .select("site_id", "city_link", "keyword", "url")
        .distinct()
    )
    flagged = links.with_stored_flag(with_allowed(searches, crawl.sites), crawl.pages)
    return flagged.select(*searches.columns, "allowed", "stored")


def route_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pagination of each current classifieds search page and route it by result count."""
    tables = Tables(spark, data_dir)
    job = Classifieds()
    pages = current_pages(usable_fetches(tables.read("crawl_pages")))
    searches = job.read_pagers(
        _get_classifieds_pages(
            tables, pages, "/search/", {**job.search_fields, "rows": job.rows}
        )
    )
    return searches.select(
        "page_id",
        "total",
        "route",
        "range_length",
        F.size("rows").alias("rows_present"),
    )


def paginate_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request for every numbered result page of each paged-board search, with a ``stored`` flag."""
    job = PagedBoard()
    crawl = Crawl.read(
        Tables(spark, data_dir).crawl_inputs, [job.pager], all_hosts=True
    )
    requests = paginate.paginate_numbered(
        job.searches(crawl), "last_page", job.page_parameter
    )
    return links.with_stored_flag(requests, crawl.pages).select(
        "site_id", "parent_url", "page_no", "url", "stored"
    )


def paginate_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request for every result page of each multi-page classifieds search, with a ``stored`` flag."""
    tables = Tables(spark, data_dir)
    job = Classifieds()
    pages = materialize(current_pages(usable_fetches(tables.read("crawl_pages"))))
    searches = job.read_pagers(
        _get_classifieds_pages(tables, pages, "/search/ggg", job.search_fields)
    )
    return links.with_stored_flag(job.offset_requests(searches), pages).select(
        "page_id", "row_offset", "url", "stored"
    )


def _get_classifieds_pages(
    tables: Tables, pages: DataFrame, url_part: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Extract fields from the current classifieds pages whose URL contains ``url_part``."""
    is_search = F.col("url").contains(url_part)
    search_pages = materialize(
        of_layout(pages.filter(is_search), tables.sites, layouts.CLASSIFIEDS)
    )
    return extract_from(search_pages, tables.fetches.filter(is_search), fields)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the request log to seed requests and requests within their site's allowed domains."""
    tables = Tables(spark, data_dir)
    allowed_requests = filters.filter_domains(
        tables.read("crawl_requests"), tables.sites
    )
    return allowed_requests.select("request_id", "site_id", "url", "host").distinct()


FILTER_DOMAINS_SQL = f"""
SELECT DISTINCT request_id, site_id, url, {sql.host("url")} AS host
FROM crawl_requests LEFT JOIN crawl_sites USING (site_id)
WHERE parent_url IS NULL OR {sql.allowed("url")}
"""


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request log by site, URL key and stage."""
    return links.dedupe_requests(Tables(spark, data_dir).read("crawl_requests"))


DEDUPE_REQUESTS_SQL = f"""
SELECT site_id, url_key, stage, url, parent_url, count(*) OVER (PARTITION BY site_id, url_key, stage) AS requests
FROM (SELECT DISTINCT *, {sql.url_key("url")} AS url_key FROM crawl_requests)
QUALIFY row_number() OVER (PARTITION BY site_id, url_key, stage ORDER BY url, parent_url NULLS FIRST) = 1
"""


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged request to its stored page, flagging URLs that failed or were never fetched."""
    tables = Tables(spark, data_dir)
    requests = tables.read("crawl_requests").select("request_id", "url").distinct()
    outcomes = links.request_outcomes(requests, tables.read("crawl_pages"))
    return outcomes.select(
        "request_id", "url_key", "outcome", "page_id", "http_status", "html_chars"
    )


FOLLOW_LINKS_SQL = f"""
WITH deciding AS (
    SELECT {sql.url_key("url")} AS url_key, {sql.USABLE} AS usable, page_id, http_status, length(html) AS html_chars
    FROM crawl_pages
    QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY usable DESC, page_id DESC) = 1
)
SELECT request_id, url_key, CASE WHEN usable THEN 'found' WHEN NOT usable THEN 'unusable' ELSE 'missing' END AS outcome,
       page_id, http_status, html_chars::INT AS html_chars
FROM (SELECT DISTINCT request_id, {sql.url_key("url")} AS url_key FROM crawl_requests)
LEFT JOIN deciding USING (url_key)
"""


def merge_requests(
    spark: SparkSession, data_dir: str, day: date = TARGET_DAY
) -> DataFrame:
    """Merge one day's classifieds contact page requests, flagging which of the three branches produced each."""
    job = Classifieds()
    fields = [field for field in job.fields if field != job.form_values]
    crawl = Crawl.read(
        Tables(spark, data_dir).crawl_inputs.of_layouts(job.layout),
        fields,
        Days.only(day),
    )
    merged = links.merge_requests(
        job.contact_pages(crawl), keys=["site_id", "url_key", "page_id"]
    )
    flags = (
        F.array_contains("branches", branch).alias(f"via_{branch}")
        for branch in ("inline", "paged", "recovery")
    )
    return merged.select("site_id", "url_key", *flags, "page_id")


def encode_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each keyword for each of a site's search URL templates."""
    tables = Tables(spark, data_dir)
    templates = (
        tables.read("start_urls")
        .filter(F.col("url_template").contains(links.KEYWORD_PLACEHOLDER))
        .distinct()
    )
    searches = explode_choices(
        with_site(templates, tables.sites, "layout"), tables.read("keywords"), "keyword"
    )
    encoded = urls.encode_keyword("keyword", layouts.keyword_space())
    return searches.select(
        "site_id", "url_template", "keyword", encoded.alias("encoded")
    )


ENCODE_KEYWORD_SQL = """
SELECT DISTINCT site_id, url_template, keyword, replace(keyword, ' ', if(layout = 'paged_board', '%20', '+')) AS encoded
FROM start_urls LEFT JOIN crawl_sites USING (site_id) JOIN keywords ON contains(url_template, '{}')
"""


def format_url(
    spark: SparkSession, data_dir: str, template: str = "http://{host}/robots.txt"
) -> DataFrame:
    """Build a URL from ``template`` (robots.txt by default) for each host in a site's request log."""
    requests = Tables(spark, data_dir).read("crawl_requests")
    hosts = (
        requests.select("site_id", urls.url_host("url").alias("host"))
        .dropna()
        .distinct()
    )
    return hosts.withColumn("url", urls.format_url(template, host="host"))


FORMAT_URL_SQL = f"""
SELECT DISTINCT site_id, {sql.host("r.url")} AS host, 'http://' || host || '/robots.txt' AS url
FROM crawl_requests r
WHERE host IS NOT NULL
"""
