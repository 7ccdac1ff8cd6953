"""Define a custom crawl as a pipeline of stages, each of which transforms pages into rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import extract_matches
from crawlsift.operators.fields import Field, Values, read_fields
from crawlsift.operators.filters import filter_domains
from crawlsift.operators.pages import with_url_key
from crawlsift.plans.crawl import LINEAGE_COLUMNS, UNDATED, Crawl, Days, build_requests
from crawlsift.sources.tables import CrawlInputs, create_empty_df

_PAGE_SCHEMA = "site_id bigint, from_day date, to_day date, url_key string, page_id bigint, url string, referrers bigint"
_REQUIRED_STAGE_COLUMNS = {*LINEAGE_COLUMNS, "page_id", "url", "href"}


@dataclass(frozen=True)
class Stage:
    """One stage of a crawl pipeline.

    ``step`` receives one row per site and page, with ``page_id``, ``url``, ``referrers`` (the number of pages in the
    previous stage that link to it) and one column per field. Every stage except the last must preserve its input
    columns and add ``href``, the link to follow. The last stage's output is the crawl result.
    """

    name: str
    fields: Mapping[str, Field]
    step: Callable[[DataFrame], DataFrame]


def links_at(name: str, path: str) -> Stage:
    """Build a stage that follows the links selected by an XPath."""
    return Stage(
        name,
        {"hrefs": Values(path)},
        lambda pages_df: pages_df.withColumn("href", F.explode("hrefs")),
    )


def matches_at(name: str, path: str, pattern: str) -> Stage:
    """Build a final stage that emits each distinct regex match (``value``) in the nodes selected by an XPath."""

    def explode_matches(pages_df: DataFrame) -> DataFrame:
        value_col = F.explode(
            F.array_distinct(extract_matches("texts", pattern))
        ).alias("value")
        return pages_df.select("site_id", "url", value_col, "referrers")

    return Stage(name, {"texts": Values(path)}, explode_matches)


def run_stages(
    inputs: CrawlInputs, layout: str, stages: Sequence[Stage], days: Days = UNDATED
) -> DataFrame:
    """Run a pipeline of stages from the start pages of all sites with the given layout.

    Between stages, off-site requests are dropped and the rest are deduplicated. The stages are validated first, so
    an invalid pipeline raises ``ValueError`` before any page is read.
    """
    validate_stages(inputs.sites.sparkSession, stages)
    crawl = Crawl.read(
        inputs.of_layouts(layout),
        [field for stage in stages for field in stage.fields.values()],
        days,
    )
    first, *remaining = stages
    df = first.step(
        crawl.start_pages(layout, **first.fields).withColumn(
            "referrers", F.lit(0).cast("bigint")
        )
    )
    for stage in remaining:
        requests_df = with_url_key(
            filter_domains(build_requests(df, "href", "page_id"), crawl.sites)
        )
        by_page = requests_df.groupBy(*LINEAGE_COLUMNS, F.col("url_key").alias("url"))
        df = stage.step(
            crawl.open(
                by_page.agg(F.count_distinct("page_id").alias("referrers")),
                **stage.fields,
            )
        )
    return df


def validate_stages(spark: SparkSession, stages: Sequence[Stage]) -> None:
    """Dry-run each stage on an empty DataFrame and raise ``ValueError`` if the stages cannot run in sequence."""
    names = [stage.name for stage in stages]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"a crawl needs at least one stage, and no name twice: {names}"
        )
    for stage in stages:
        if not all(isinstance(field, Field) for field in stage.fields.values()):
            raise ValueError(f"stage {stage.name!r} has a field that is no Field")
        pages_df = read_fields(
            create_empty_df(spark, f"{_PAGE_SCHEMA}, html string"), stage.fields
        ).drop("html")
        try:
            missing_columns = _REQUIRED_STAGE_COLUMNS - set(
                stage.step(pages_df).columns
            )
        except AnalysisException as error:
            raise ValueError(f"stage {stage.name!r} cannot run: {error}") from error
        if missing_columns and stage.name != names[-1]:
            raise ValueError(
                f"stage {stage.name!r} must pass on {sorted(missing_columns)} to the next"
            )
