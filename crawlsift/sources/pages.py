"""Read pages, ingest raw dumps and maintain a snapshot of current pages. Both stores are partitioned by host shard."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import WHITE_SPACE
from crawlsift.functions.urls import url_host
from crawlsift.operators.pages import usable_fetches
from crawlsift.operators.skew import pick_per_key
from crawlsift.sources.hosts import HOST_COLUMNS, HOST_SCHEMA, arrange_by_host
from crawlsift.sources.store import JSON_OPTIONS, KeyedStore, Store
from crawlsift.sources.tables import CRAWL_TABLES, SCHEMAS, CrawlInputs, Tables

PAGE_SCHEMA = SCHEMAS["crawl_pages"]
SNAPSHOT_SCHEMA = (
    "url_key string, page_id bigint, site_id bigint, url string, html string, fetched_at timestamp_ntz, "
    f"first_fetched_at timestamp_ntz, {HOST_SCHEMA}"
)


def read_pages(
    spark: SparkSession, path: str, format: str = "parquet", streaming: bool = False
) -> DataFrame:
    """Read fetches from any file format Spark supports, as a batch or streaming DataFrame."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format(format)
        .schema(PAGE_SCHEMA)
        .options(**(JSON_OPTIONS if format == "json" else {}))
        .load(path)
    )


class PageIntake:
    """The ingestion table for raw JSON Lines dumps, with a quarantine for rejected lines.

    Both are partitions of one store, so a dump is parsed once and both outputs are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{PAGE_SCHEMA}, html_chars int, outcome string, raw_line string, shelf string, {HOST_SCHEMA}"
        self.store = Store(
            spark,
            path,
            schema,
            partition_by=["shelf", "host_shard"],
            arrange=_arrange_partitions,
        )

    def load(self, dump_path: str) -> DataFrame:
        """Ingest the files at ``dump_path`` and return line and HTML character counts by ``outcome`` and site."""
        options = {
            **JSON_OPTIONS,
            "columnNameOfCorruptRecord": "_unreadable",
            "allowSingleQuotes": "false",
        }
        parsed_page = F.from_json(
            "raw_line", f"{PAGE_SCHEMA}, _unreadable string", options
        )
        lines_df = (
            self.store.spark.read.text(dump_path)
            .select(F.col("value").alias("raw_line"))
            .withColumn("page", parsed_page)
        )
        # Spark returns partial results for malformed JSON and ignores trailing text after the object.
        is_well_formed = F.col("page._unreadable").isNull() & F.rtrim(
            "raw_line", F.lit(" \t")
        ).endswith("}")
        pages_df = lines_df.select(
            "raw_line", F.when(is_well_formed, F.col("page")).alias("page")
        ).select("*", "page.*")

        outcome = (
            F.when(F.col("page").isNull(), "corrupt")
            .when(
                url_host("url").isNull() | F.col("url").rlike(f"[{WHITE_SPACE}]"),
                "bad_url",
            )
            .when(
                F.col("http_status").isNull() | ~F.col("http_status").between(200, 299),
                "failed",
            )
            .when(F.col("html").isNull(), "no_body")
            .otherwise("accepted")
        )
        is_accepted = F.col("outcome") == "accepted"
        classified_df = pages_df.withColumns(
            {"outcome": outcome, "html_chars": F.length("html")}
        ).withColumns(
            {
                "shelf": F.when(is_accepted, "pages").otherwise("quarantine"),
                "html": F.when(is_accepted, F.col("html")),
                "raw_line": F.when(~is_accepted, F.col("raw_line")),
            }
        )
        total_html_chars = F.coalesce(F.sum("html_chars"), F.lit(0)).alias("html_chars")
        ingested_df = self.store.append(classified_df)
        return ingested_df.groupBy("outcome", "site_id").agg(
            F.count("*").alias("line_count"), total_html_chars
        )

    def pages(self) -> DataFrame:
        """Return the accepted fetches from all loads."""
        return self.as_fetches().drop(*HOST_COLUMNS)

    def as_fetches(self) -> DataFrame:
        """Return the accepted fetches with their host keys, which crawl jobs use to prune other sites' files."""
        return (
            self.store.read()
            .filter("shelf = 'pages'")
            .drop("html_chars", "outcome", "raw_line", "shelf")
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their ``outcome`` and ``raw_line``."""
        return (
            self.store.read()
            .filter("shelf = 'quarantine'")
            .select("outcome", "site_id", "raw_line")
        )


class PageSnapshot:
    """The latest page per URL key, maintained by upserting fetches in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(
            spark,
            path,
            SNAPSHOT_SCHEMA,
            partition_by=["host_shard"],
            arrange=arrange_by_host,
        )
        self.table = KeyedStore(self.store, _get_latest_pages)

    def upsert(self, fetches_df: DataFrame) -> None:
        """Upsert a batch. A usable fetch replaces a page with a lower ``page_id``; unusable fetches are ignored."""
        self.table.upsert(
            usable_fetches(fetches_df).withColumn(
                "first_fetched_at", F.col("fetched_at")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read(lambda pages: pages.drop(*HOST_COLUMNS))

    def as_fetches(self) -> DataFrame:
        """Return the pages as crawl input. Versions are not merged, since crawl jobs select the latest themselves."""
        return (
            self.store.read()
            .drop("url_key", "first_fetched_at")
            .withColumn("http_status", F.lit(200))
        )

    def describe(self) -> DataFrame:
        """Return the snapshot with each page's HTML replaced by its length, ``html_chars``."""
        size_columns = {"html_chars": F.length("html")}
        return self.table.read(
            lambda pages: pages.withColumns(size_columns).drop("html", *HOST_COLUMNS)
        )


@dataclass(frozen=True)
class StoredPageTables(Tables):
    """Input tables whose crawls read ingested dumps or a snapshot instead of ``crawl_pages``.

    A job then scans only the files of domains it can reach. With a snapshot, it also parses few superseded
    pages.
    """

    pages: PageIntake | PageSnapshot

    @property
    def crawl_inputs(self) -> CrawlInputs:
        self.check(*(name for name in CRAWL_TABLES if name != "crawl_pages"))
        if not self.pages.store.commit_count():
            raise ValueError(f"No pages were stored at {self.pages.store.path}")
        return CrawlInputs(
            self.sites,
            self.read("keywords"),
            self.read("start_urls"),
            self.pages.as_fetches(),
        )


def _arrange_partitions(lines: DataFrame) -> DataFrame:
    return arrange_by_host(
        lines, "shelf", url=F.when(F.col("shelf") == "pages", F.col("url"))
    )


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    latest_df = pick_per_key(
        pages, ["url_key"], ["page_id"], F.min("first_fetched_at").alias("_earliest")
    )
    return latest_df.withColumn("first_fetched_at", F.col("_earliest")).drop(
        "_earliest"
    )
