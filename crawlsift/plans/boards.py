"""Crawl plans for the four job-board layouts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.functions.addresses import ADDRESS_REGEXES
from crawlsift.functions.dates import DateStyle
from crawlsift.functions.pagers import pager_count
from crawlsift.functions.text import first_of, extract_matches
from crawlsift.functions.urls import absolute_url
from crawlsift.operators.extract import explode_rows
from crawlsift.operators.fields import Addresses, Field, Rows, Values
from crawlsift.operators.filters import exclude_values, limit_rows, require_match
from crawlsift.operators.paginate import (
    numbered_url,
    paginate_numbered,
    with_highest_stored,
)
from crawlsift.operators.pairs import last_per_key, zip_columns
from crawlsift.plans.crawl import (
    LINEAGE_COLUMNS,
    ContactJob,
    Crawl,
    extract_first_contact_hits,
    filter_posted_on,
    build_requests,
    extract_contact_hits,
)


class LinkingBoard(ContactJob):
    """Base class for boards whose result pages link to postings.

    Links and dates are extracted as separate lists and zipped by position. If a site's custom paths include ``rows``,
    they are extracted per row instead, so a missing value cannot misalign the lists.
    """

    @property
    def link_fields(self) -> list[Field]:
        return [field for field in self.fields if not isinstance(field, Addresses)]

    def posting_requests(self, crawl: Crawl) -> DataFrame:
        """Build requests for the listed postings, filtered to the target days if the result pages show dates."""
        raise NotImplementedError

    def links_tried(self, crawl: Crawl) -> list[DataFrame]:
        return [self.posting_requests(crawl)]

    def _own_rows(self, crawl: Crawl) -> dict[str, Field]:
        return (
            {"rows": self.optional_rows}
            if self.optional_rows in crawl.own_fields
            else {}
        )

    def _preferring_rows(self, results: DataFrame) -> DataFrame:
        if "rows" not in results.columns:
            return results
        aligned = {
            cell: F.coalesce(F.transform(f"rows.{cell}", first_of), cell)
            for cell in self.optional_rows.cells
        }
        return results.withColumns(aligned).drop("rows")


@dataclass(frozen=True)
class PagedBoard(LinkingBoard):
    """Paginate through numbered search results and extract all unblocked addresses from the target day's postings."""

    layout: str = layouts.PAGED_BOARD
    pager: Values = Values(layouts.PAGED_PAGER)
    links: Values = Values(layouts.PAGED_LINKS)
    dates: Values = Values(layouts.PAGED_DATES)
    addresses: Addresses = Addresses("alpha")
    date_style: DateStyle = layouts.DATE_STYLES[layouts.PAGED_BOARD]
    page_parameter: str = "page"

    optional_rows = layouts.LISTING_ROWS[layouts.PAGED_BOARD]

    def searches(self, crawl: Crawl) -> DataFrame:
        """Return each start ``url`` that has a stored page, with that page's ``stored_url`` and ``last_page``."""
        requests = crawl.start_requests(self.layout).select(
            *LINEAGE_COLUMNS, "url", F.col("url").alias("start_url")
        )
        pages = require_match(crawl.open(requests, pager=self.pager), "pager")
        renamed_df = pages.withColumnsRenamed({"url": "stored_url", "start_url": "url"})
        return renamed_df.select(
            *LINEAGE_COLUMNS,
            "url",
            "stored_url",
            pager_count("pager", "last").alias("last_page"),
        )

    def result_requests(self, crawl: Crawl, beyond_stored: bool = False) -> DataFrame:
        """Build requests up to the last stored page, or up to the pager's last page if ``beyond_stored`` is set."""
        searches = self.searches(crawl)
        last_page = F.col("last_page")
        if not beyond_stored:
            first_url = absolute_url(
                "stored_url", numbered_url("url", F.lit(1), self.page_parameter)
            )
            searches = with_highest_stored(
                searches, crawl.pages, self.page_parameter, first_url
            )
            last_page = F.least(
                F.coalesce(last_page, F.lit(0)), F.greatest("highest_stored", F.lit(1))
            )
        return build_requests(
            paginate_numbered(searches, last_page, self.page_parameter),
            "url",
            base="stored_url",
        )

    def posting_requests(self, crawl: Crawl) -> DataFrame:
        listing_fields = {
            "href": self.links,
            "date_text": self.dates,
            **self._own_rows(crawl),
        }
        results = crawl.follow(self.result_requests(crawl), **listing_fields)
        tokenized_df = results.withColumn(
            "date_text", extract_matches("date_text", self.date_style.token_regex)
        )
        return _dated_requests(self._preferring_rows(tokenized_df), self.date_style)

    def links_tried(self, crawl: Crawl) -> list[DataFrame]:
        return [
            self.result_requests(crawl, beyond_stored=True),
            self.posting_requests(crawl),
        ]

    def contacts(self, crawl: Crawl) -> DataFrame:
        postings = crawl.follow(self.posting_requests(crawl), addresses=self.addresses)
        return exclude_values(
            extract_contact_hits(postings, "addresses"), "email", crawl.sites
        )


@dataclass(frozen=True)
class DatedBoard(LinkingBoard):
    """Extract the first address from each of the target day's postings in the search results."""

    layout: str = layouts.DATED_BOARD
    links: Values = Values(layouts.DATED_LINKS)
    dates: Values = Values(layouts.DATED_DATES)
    addresses: Addresses = Addresses("alpha")
    date_style: DateStyle = layouts.DATE_STYLES[layouts.DATED_BOARD]

    optional_rows = layouts.LISTING_ROWS[layouts.DATED_BOARD]

    def posting_requests(self, crawl: Crawl) -> DataFrame:
        results = crawl.start_pages(
            self.layout, href=self.links, date_text=self.dates, **self._own_rows(crawl)
        )
        return _dated_requests(self._preferring_rows(results), self.date_style)

    def contacts(self, crawl: Crawl) -> DataFrame:
        return extract_first_contact_hits(
            crawl.follow(self.posting_requests(crawl), addresses=self.addresses),
            "addresses",
        )


@dataclass(frozen=True)
class UndatedBoard(LinkingBoard):
    """Extract the first address from every posting in the search results."""

    layout: str = layouts.UNDATED_BOARD
    links: Values = Values(layouts.UNDATED_LINKS)
    addresses: Addresses = Addresses("alpha")

    optional_rows = layouts.LISTING_ROWS[layouts.UNDATED_BOARD]

    def posting_requests(self, crawl: Crawl) -> DataFrame:
        results = self._preferring_rows(
            crawl.start_pages(self.layout, href=self.links, **self._own_rows(crawl))
        )
        return build_requests(results.withColumn("href", F.explode("href")), "href")

    def contacts(self, crawl: Crawl) -> DataFrame:
        return extract_first_contact_hits(
            crawl.follow(self.posting_requests(crawl), addresses=self.addresses),
            "addresses",
        )


@dataclass(frozen=True)
class InlineBoard(ContactJob):
    """Extract all addresses from a board's leading blocks, filtered to the target day. Follows no links."""

    layout: str = layouts.INLINE_BOARD
    blocks: Rows = layouts.INLINE_BLOCKS
    block_limit: int = layouts.INLINE_BLOCK_LIMIT
    address_pattern: str = "alnum"
    date_style: DateStyle = layouts.DATE_STYLES[layouts.INLINE_BOARD]

    @property
    def link_fields(self) -> list[Field]:
        return []

    def links_tried(self, crawl: Crawl) -> list[DataFrame]:
        return []

    def leading_blocks(self, pages: DataFrame) -> DataFrame:
        """Explode the first ``block_limit`` entries of ``blocks``, adding their ``posted`` date and ``addresses``."""
        blocks = limit_rows(
            explode_rows(require_match(pages, "blocks"), "blocks"), self.block_limit
        )
        addresses = extract_matches("texts", ADDRESS_REGEXES[self.address_pattern])
        return blocks.withColumns(
            {"posted": self._block_date(), "addresses": addresses}
        )

    def contacts(self, crawl: Crawl) -> DataFrame:
        blocks = self.leading_blocks(crawl.start_pages(self.layout, blocks=self.blocks))
        return extract_contact_hits(
            filter_posted_on(blocks, F.col("posted")), "addresses"
        )

    def _block_date(self) -> Column:
        return self.date_style.date(
            first_of(extract_matches("date_text", self.date_style.token_regex))
        )


def _dated_requests(results: DataFrame, date_style: DateStyle) -> DataFrame:
    """Build target-day requests by zipping each page's links and dates. Duplicate links use their last date."""
    listings = require_match(results, "href").select(
        *LINEAGE_COLUMNS, "page_id", "url", "href", "date_text"
    )
    links = last_per_key(
        zip_columns(listings, "href", "date_text"),
        "href",
        within=[*LINEAGE_COLUMNS, "page_id"],
    )
    return build_requests(filter_posted_on(links, date_style.date("date_text")), "href")
