"""Crawl plan for directories: read an index of offices and extract one record per detail page."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift import layouts
from crawlsift.operators.extract import ALL_LINKS
from crawlsift.operators.fields import Field, Markup, Values
from crawlsift.operators.records import Step, process_records
from crawlsift.plans.crawl import Crawl, Job, build_requests


@dataclass(frozen=True)
class Directory(Job):
    """Follow the detail links on each index page and extract a record from every detail page.

    ``steps`` is a hook for cleaning or enriching the records and is empty by default.
    """

    layout: str = layouts.DIRECTORY
    links: Values = Values(ALL_LINKS)
    detail_url: str = layouts.DETAIL_URL
    record_fields: Mapping[str, Field] = field(
        default_factory=layouts.RECORD_FIELDS.copy
    )
    steps: Sequence[Step] = ()

    @property
    def fields(self) -> list[Field]:
        return [self.links, *self.record_fields.values()]

    @property
    def link_fields(self) -> list[Field]:
        return [self.links]

    def links_tried(self, crawl: Crawl) -> list[DataFrame]:
        links = crawl.start_pages(self.layout, hrefs=self.links).withColumn(
            "href", F.explode("hrefs")
        )
        return [
            build_requests(links, "href").filter(F.col("url").contains(self.detail_url))
        ]

    def records(self, crawl: Crawl) -> DataFrame:
        """Return one row per site and detail page, with ``url_key``, stored ``url`` and the record's array columns."""
        [requests] = self.links_tried(crawl)
        pages = crawl.follow(requests, **self.record_fields).select(
            "site_id", "url_key", "url", *self.record_fields
        )
        return self.finish(pages)

    def finish(self, pages: DataFrame) -> DataFrame:
        """Convert markup fields to string arrays, matching the other record fields, then apply ``steps``."""
        markup_cols = {
            name: F.col(name).markup
            for name, spec in self.record_fields.items()
            if isinstance(spec, Markup)
        }
        return process_records(pages.withColumns(markup_cols), self.steps)
