"""Run a crawl over stored pages as a chain of joins.

The fetch log is scanned once, regardless of the number of hops, jobs and days. The scan drops markup that no path can
match. The rest is parsed after the shuffle that selects the current pages, so superseded fetches are never parsed and
the load is balanced however the listings are distributed across files. The result is a narrow table of pages keyed by
URL key, and each hop is an equi-join against it.

Each row has a ``from_day`` to ``to_day`` range: the run dates that would reach it. A listing date narrows the range to
one day, and opening a page intersects it with that page's validity interval. Single-day runs, backfills and
historical replays therefore share one plan, with no loop over days.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.text import ColumnOrName
from crawlsift.functions.urls import absolute_url
from crawlsift.layouts import keyword_space
from crawlsift.operators.fields import Field, Rows, read_fields
from crawlsift.operators.filters import filter_domains, first_match
from crawlsift.operators.links import keyword_urls
from crawlsift.operators.pages import (
    current_pages,
    page_versions,
    usable_fetches,
    with_url_key,
)
from crawlsift.operators.skew import join_small_table
from crawlsift.plans.reach import start_fetches, filter_to_scope
from crawlsift.scratch import materialize_parsed
from crawlsift.sources.tables import CrawlInputs

# Columns present on every row of a crawl.
LINEAGE_COLUMNS = ("site_id", "from_day", "to_day")


@dataclass(frozen=True)
class Days:
    """The target date range of a crawl. With ``as_fetched``, each day uses only the pages fetched as of that day."""

    first: date
    last: date
    as_fetched: bool = False

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the last day, {self.last}, lies before the first, {self.first}"
            )

    @classmethod
    def only(cls, day: date) -> "Days":
        return cls(day, day)


# Placeholder for crawls with no date filter.
UNDATED = Days.only(date(1970, 1, 1))


@dataclass(frozen=True)
class Crawl:
    """The inputs and extracted fields for one or more jobs. Create instances with :meth:`read`.

    ``own_fields`` maps a job's field to its overrides, and each override to the ids of the sites that use it.
    """

    inputs: CrawlInputs
    starts: DataFrame
    pages: DataFrame
    columns: Mapping[Field, str]
    own_fields: Mapping[Field, Mapping[Field, list[int]]] = field(default_factory=dict)

    @classmethod
    def read(
        cls,
        inputs: CrawlInputs,
        fields: Iterable[Field],
        days: Days = UNDATED,
        all_hosts: bool = False,
        used_only_by: Mapping[Field, str | Collection[str | int]] | None = None,
        starts_only: bool = False,
    ) -> "Crawl":
        """Scan the fetch log and materialize the fields of the current pages in the shared directory.

        Unless ``all_hosts`` is set, pages on hosts unreachable from the given sites are skipped. Likewise, a field
        that ``used_only_by`` restricts to certain layouts or site ids is extracted only on hosts reachable from those
        sites. With ``starts_only``, only the start pages are read.
        """
        templates = join_small_table(
            inputs.start_urls,
            inputs.sites.select("site_id", "layout"),
            ["site_id"],
            "inner",
        )
        start_urls = keyword_urls(templates, inputs.keywords, keyword_space())
        fetches = usable_fetches(inputs.fetches)
        field_filters = {}
        if not all_hosts:
            scope = filter_to_scope(inputs.fetches, inputs.sites, start_urls)
            # Share one flag column per site group: per-field host checks make the generated Java too large to compile.
            flags = {}
            for spec, group in (used_only_by or {}).items():
                group = frozenset([group] if isinstance(group, str) else group)
                field_filters[spec] = F.col(
                    flags.setdefault(group, f"_reached_{len(flags)}")
                )
            fetches = usable_fetches(
                scope.fetches.withColumns(
                    {flags[group]: scope.of_any(group) for group in flags}
                )
            )
        if days.as_fetched:
            fetches = fetches.filter(F.to_date("fetched_at") <= days.last)
        if starts_only:
            fetches = start_fetches(
                fetches, start_urls, current_only=not days.as_fetched
            )

        columns = {
            spec: f"field_{index}" for index, spec in enumerate(dict.fromkeys(fields))
        }
        fields_by_name = {name: spec for spec, name in columns.items()}
        output_cols = ["url_key", "page_id", "url", *fields_by_name]
        if days.as_fetched:
            select_versions = partial(
                page_versions, first_day=days.first, last_day=days.last
            )
            parsed_df = read_fields(
                fetches, fields_by_name, field_filters, select_versions
            )
            pages = materialize_parsed(
                parsed_df.select(*output_cols, "fetched_at", "valid_from", "valid_to")
            )
        else:
            parsed_df = read_fields(
                fetches, fields_by_name, field_filters, current_pages
            )
            validity_cols = {
                "valid_from": F.lit(days.first),
                "valid_to": F.lit(days.last),
            }
            pages = materialize_parsed(parsed_df.select(*output_cols)).withColumns(
                validity_cols
            )
        start_urls = start_urls.withColumns(
            {"from_day": F.lit(days.first), "to_day": F.lit(days.last)}
        )
        return cls(inputs, start_urls, pages, columns)

    @property
    def sites(self) -> DataFrame:
        return self.inputs.sites

    def start_requests(self, *layouts: str) -> DataFrame:
        """Return the start ``url`` for each ``keyword`` on sites with the given layouts."""
        return self.starts.filter(F.col("layout").isin(*layouts)).drop("layout")

    def start_pages(self, *layouts: str, **fields: Field) -> DataFrame:
        """Return the pages for the start URLs, without filtering by domain."""
        return self.open(self.start_requests(*layouts).drop("keyword"), **fields)

    def open(
        self, requests: DataFrame, how: str = "inner", **fields: Field
    ) -> DataFrame:
        """Replace each request's ``url`` with its page's ``url_key``, ``page_id``, stored ``url`` and ``fields``.

        Requests are first deduplicated on URL key and all other columns, so a link that appears on every page
        is joined once per site. A filter on the fields, such as ``require_match``, is pushed down to the pages
        side and excludes all other page types from the join.
        """
        deduped_df = with_url_key(requests).drop("url").distinct()
        pages = self.pages.withColumnRenamed("url_key", "_key").drop("fetched_at")
        joined_df = deduped_df.join(
            pages,
            F.expr("url_key = _key AND valid_from <= to_day AND from_day <= valid_to"),
            how,
        )
        overlap_cols = {
            "from_day": F.greatest("from_day", "valid_from"),
            "to_day": F.least("to_day", "valid_to"),
        }
        field_cols = {name: self._reading(spec) for name, spec in fields.items()}
        return joined_df.withColumns(overlap_cols | field_cols).drop(
            "_key", "valid_from", "valid_to", *self.columns.values()
        )

    def _reading(self, spec: Field) -> Column:
        """Return a field's extracted value, preferring the site's override. Null if neither has a value."""
        overrides = self.own_fields.get(spec, {}).items()
        cases = [
            F.when(F.col("site_id").isin(site_ids), F.col(self.columns[override]))
            for override, site_ids in overrides
        ]
        return F.coalesce(
            *cases,
            self.columns.get(spec, F.lit(None)) if overrides else self.columns[spec],
        )

    def follow(
        self, requests: DataFrame, how: str = "inner", **fields: Field
    ) -> DataFrame:
        """Open only the requests within their site's allowed domains."""
        return self.open(
            filter_domains(requests, self.sites).drop("host"), how, **fields
        )


def build_requests(
    rows: DataFrame, href: ColumnOrName, *keep: ColumnOrName, base: str = "url"
) -> DataFrame:
    """Build a request for each row's link, resolved against its page URL."""
    return rows.select(*LINEAGE_COLUMNS, *keep, absolute_url(base, href).alias("url"))


def filter_posted_on(rows: DataFrame, day: Column) -> DataFrame:
    """Keep rows whose date falls within their target range, and narrow the range to that day."""
    return explode_days(
        rows,
        F.filter(F.array(day), lambda x: x.between(F.col("from_day"), F.col("to_day"))),
    )


def explode_days(rows: DataFrame, days: Column) -> DataFrame:
    """Explode ``days`` into rows with single-day ranges. Rows where ``days`` is null keep their original range."""
    exploded_df = rows.withColumn(
        "_day", F.explode(F.coalesce(days, F.array(F.lit(None).cast("date"))))
    )
    return exploded_df.withColumns(
        {bound: F.coalesce("_day", bound) for bound in ("from_day", "to_day")}
    ).drop("_day")


@dataclass(frozen=True)
class Job:
    """A crawl job for one layout. Paths are attributes, so ``dataclasses.replace`` can adapt it to a site redesign."""

    layout: str

    # Field that replaces the separate link and date lists on sites that define their own row paths.
    optional_rows: ClassVar[Rows | None] = None

    @property
    def fields(self) -> list[Field]:
        """The fields that :meth:`Crawl.read` must extract for this job."""
        return [value for value in vars(self).values() if isinstance(value, Field)]

    @property
    def link_fields(self) -> list[Field]:
        """The fields that determine which links to follow. If empty, the job opens only its start pages."""
        return self.fields

    def links_tried(self, crawl: Crawl) -> list[DataFrame]:
        """Return the requests for each hop after the start pages, including links that are disallowed or not stored."""
        raise NotImplementedError

    def read(self, inputs: CrawlInputs, days: Days = UNDATED) -> Crawl:
        """Build a crawl for this job only."""
        return Crawl.read(
            inputs.of_layouts(self.layout),
            self.fields,
            days,
            starts_only=not self.link_fields,
        )


class ContactJob(Job):
    """A job that extracts contact values for the ledger."""

    def contacts(self, crawl: Crawl) -> DataFrame:
        """Return every contact hit: ``site_id``, ``email``, the first ``day`` it is found, and the page ``url``."""
        raise NotImplementedError


def extract_contact_hits(pages: DataFrame, column: str) -> DataFrame:
    """Explode an array column into rows with the :meth:`ContactJob.contacts` schema."""
    return pages.select(
        "site_id",
        F.explode(column).alias("email"),
        F.col("from_day").alias("day"),
        "url",
    )


def extract_first_contact_hits(pages: DataFrame, column: str) -> DataFrame:
    """Return a contact hit for only the first value on each page, even if that value is already in the ledger."""
    return extract_contact_hits(
        first_match(pages, column).withColumn(column, F.array(column)), column
    )
