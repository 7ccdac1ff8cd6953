"""Crawl plan for classifieds: cities, searches, result pages, and then reply forms or postings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.dates import (
    ISO_DATE,
    DateStyle,
    get_anniversary_dates,
    month_day,
    parse_date,
)
from crawlsift.functions.pagers import pager_count
from crawlsift.functions.text import first_of
from crawlsift.functions.urls import (
    absolute_url,
    encode_keyword,
    format_url,
    reply_url,
    url_host,
    url_key,
)
from crawlsift.operators.extract import explode_rows, first_match_among
from crawlsift.operators.fields import Field, Rows, Values
from crawlsift.operators.filters import (
    limit_rows,
    require_match,
    route_by_count,
    route_by_date,
)
from crawlsift.operators.links import expand_searches
from crawlsift.operators.paginate import (
    offset_parameter,
    paginate_offset,
    with_highest_stored,
)
from crawlsift.operators.sites import with_allowed
from crawlsift.operators.skew import skew_join_nullable
from crawlsift.plans.crawl import (
    ContactJob,
    Crawl,
    extract_first_contact_hits,
    explode_days,
    build_requests,
)
from crawlsift.scratch import materialize


@dataclass(frozen=True)
class Classifieds(ContactJob):
    """Search every city for every keyword and extract the first form value for each listing on the target day.

    Listing dates have no year, so only month and day are compared. If the date parses, the crawl opens the reply
    form. Otherwise it falls back to the posting itself, which has its own date.
    """

    layout: str = layouts.CLASSIFIEDS
    city_links: Values = Values(layouts.CITY_LINKS)
    search_box: Values = Values(layouts.SEARCH_BOX)
    total: Values = Values(layouts.SEARCH_TOTAL)
    shown_range: Values = Values(layouts.SEARCH_RANGE)
    rows: Rows = layouts.LISTING_ROWS[layouts.CLASSIFIEDS]
    posted_time: Values = Values(layouts.POSTED_TIME)
    posted_time_fallback: Values = Values(layouts.POSTED_TIME_FALLBACK)
    form_values: Values = Values(layouts.FORM_VALUES)
    date_style: DateStyle = layouts.DATE_STYLES[layouts.CLASSIFIEDS]
    search_url: str = layouts.SEARCH_URL
    later_page_url: str = layouts.LATER_PAGE_URL
    page_size: int = layouts.RESULTS_PER_PAGE

    @property
    def search_fields(self) -> dict[str, Field]:
        """The columns required by :meth:`read_pagers` and :meth:`offset_requests`."""
        return {
            "total": self.total,
            "range_length": self.shown_range,
            "box": self.search_box,
        }

    @property
    def posting_fields(self) -> dict[str, Field]:
        """The columns required by :func:`posted_date`."""
        return {
            "posted_time": self.posted_time,
            "posted_time_fallback": self.posted_time_fallback,
        }

    @property
    def link_fields(self) -> list[Field]:
        return [self.city_links, self.rows, *self.search_fields.values()]

    def city_searches(self, crawl: Crawl) -> DataFrame:
        """Build a search ``url`` for each ``keyword`` and each ``city_link`` on an index page (``index_url``)."""
        index_pages = crawl.start_pages(
            self.layout, city_link=self.city_links
        ).withColumnRenamed("url", "index_url")
        cities = index_pages.withColumn("city_link", F.explode("city_link")).drop(
            "url_key", "page_id"
        )
        return expand_searches(
            cities, "city_link", crawl.inputs.keywords, self.search_url
        )

    def search_requests(self, crawl: Crawl) -> DataFrame:
        return build_requests(self.city_searches(crawl), "url", base="index_url")

    def first_pages(self, crawl: Crawl) -> DataFrame:
        """Return the stored first page of each search that reports a total, with its ``rows`` and parsed pager."""
        pages = crawl.follow(
            self.search_requests(crawl), rows=self.rows, **self.search_fields
        )
        return self.read_pagers(require_match(pages, "total"))

    def read_pagers(self, searches: DataFrame) -> DataFrame:
        """Parse the search fields into ``total``, ``range_length`` and the ``box`` text, and assign a ``route``."""
        parsed_cols = {
            "total": pager_count("total", "total"),
            "range_length": pager_count("range_length", "range"),
            "box": first_of("box"),
        }
        return route_by_count(
            searches.withColumns(parsed_cols), "total", self.page_size
        )

    def offset_requests(self, searches: DataFrame) -> DataFrame:
        """Return one row per ``row_offset`` of each paged search, with that result page's ``url``."""
        paged_searches = searches.filter(F.col("route") == "paged")
        return paginate_offset(
            paged_searches,
            "total",
            self.later_page_url,
            _later_page_slots(),
            self.page_size,
        )

    def later_requests(self, searches: DataFrame) -> DataFrame:
        """Build requests for the result pages after the first."""
        return build_requests(
            self.offset_requests(searches).filter("row_offset > 0"),
            "url",
            "route",
            base="parent_url",
        )

    def later_pages(self, crawl: Crawl, searches: DataFrame) -> DataFrame:
        """Return each paged search's stored pages after the first, with their ``rows`` and ``range_length``."""
        if offset_param := offset_parameter(self.later_page_url):
            sample_url = absolute_url(
                "url",
                format_url(self.later_page_url, offset=F.lit(0), **_later_page_slots()),
            )
            max_offsets = with_highest_stored(
                searches, crawl.pages, offset_param, sample_url
            )
            searches = max_offsets.withColumn(
                "total", F.least("total", F.zeroifnull("highest_stored") + 1)
            )
        pages = crawl.follow(
            self.later_requests(searches), rows=self.rows, range_length=self.shown_range
        )
        return require_match(pages, "rows").withColumn(
            "range_length", pager_count("range_length", "range")
        )

    def listed_rows(self, crawl: Crawl) -> DataFrame:
        """Return listings up to each pager's row count, with ``href``, ``date_text`` and their search's ``route``."""
        searches = self.first_pages(crawl)
        results = searches.unionByName(
            self.later_pages(crawl, searches), allowMissingColumns=True
        )
        listings = limit_rows(explode_rows(results, "rows"), stated_row_count())
        required_cols = ["href", "date_text"]
        return listings.withColumns(
            {name: first_of(name) for name in required_cols}
        ).dropna(subset=required_cols)

    def contact_requests(self, crawl: Crawl) -> DataFrame:
        """Build requests for the target day's reply forms and, in the ``recovery`` branch, for undated postings."""
        listings = self.listed_rows(crawl).withColumn(
            "shown", self.date_style.date("date_text")
        )
        has_date = F.col("shown").isNotNull()
        routed_df = explode_days(
            listings, F.when(has_date, _target_days("shown"))
        ).withColumns(
            {
                "branch": F.when(has_date, F.col("route")).otherwise("recovery"),
                "href": F.when(has_date, reply_url("url", "href")).otherwise(
                    F.col("href")
                ),
            }
        )
        return build_requests(routed_df, "href", "branch")

    def links_tried(self, crawl: Crawl) -> list[DataFrame]:
        return [
            self.search_requests(crawl),
            self.later_requests(self.first_pages(crawl)),
            self.contact_requests(crawl),
        ]

    def contact_pages(self, crawl: Crawl, **fields: Field) -> DataFrame:
        """Return the allowed contact pages for each ``branch`` (``inline``, ``paged``, ``recovery``), stored or not."""
        pages = crawl.follow(
            self.contact_requests(crawl), "left", **self.posting_fields, **fields
        )
        dated_pages = pages.withColumn("posted", posted_date())
        return explode_days(
            dated_pages, F.when(F.col("branch") == "recovery", _target_days("posted"))
        )

    def contacts(self, crawl: Crawl) -> DataFrame:
        return extract_first_contact_hits(
            self.contact_pages(crawl, form_values=self.form_values), "form_values"
        )

    def route_rows(self, listings: DataFrame, target_date: Column) -> DataFrame:
        """Add a ``route`` and the ``next_url`` to open, dropping listings without a link or date text."""
        dated_df = listings.dropna(subset=["href", "date_text"]).withColumn(
            "shown", self.date_style.date("date_text")
        )
        route = F.col("route")
        next_url = F.when(route == "match", reply_url("url", "href"))
        next_url = next_url.when(route == "unparsed", absolute_url("url", "href"))
        return (
            route_by_date(dated_df, F.col("shown"), target_date)
            .withColumn("next_url", next_url)
            .drop("shown")
        )


def stated_row_count() -> Column:
    """Return the number of rows to keep from a search page, using the columns from :meth:`Classifieds.read_pagers`."""
    return F.expr(
        "CASE route WHEN 'inline' THEN total WHEN 'paged' THEN range_length ELSE 0 END"
    )


def posted_date() -> Column:
    """Parse a posting's date from :attr:`Classifieds.posting_fields`."""
    return parse_date(
        first_match_among(["posted_time", "posted_time_fallback"], ISO_DATE), "yyyy-M-d"
    )


def recover_dates(
    routed_df: DataFrame, postings: DataFrame, sites: DataFrame, target_date: Column
) -> DataFrame:
    """Look up the posting date for ``unparsed`` rows from :meth:`Classifieds.route_rows` and compare it to the target.

    ``postings`` holds current pages with the posting fields. ``outcome`` is ``no_page``, ``no_date``, ``match`` or
    ``other_day``.
    """
    unparsed_df = with_allowed(
        routed_df.filter(F.col("route") == "unparsed"), sites, "next_url"
    )
    requests = materialize(
        unparsed_df.withColumn("url_key", F.when(F.col("allowed"), url_key("next_url")))
    )
    posting_dates = postings.select(
        "url_key", "page_id", posted_date().alias("posted_date")
    )
    joined_df = skew_join_nullable(requests, posting_dates, "url_key")
    outcome = (
        F.when(F.col("page_id").isNull(), "no_page")
        .when(F.col("posted_date").isNull(), "no_date")
        .when(month_day("posted_date") == month_day(target_date), "match")
        .otherwise("other_day")
    )
    return joined_df.withColumn("outcome", outcome)


def _later_page_slots() -> dict[str, Column]:
    return {"host": url_host("url"), "box": encode_keyword("box")}


def _target_days(date_col: str) -> Column:
    return get_anniversary_dates(date_col, F.col("from_day"), F.col("to_day"))
