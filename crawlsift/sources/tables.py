"""Input tables and their declared schemas. Each is a ``<name>.parquet`` file or directory in one data directory."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsift import files
from crawlsift.functions.text import strip_trailing_cr
from crawlsift.operators.skew import repartition_if_few_splits

RECORD_ARRAY_COLUMNS = (
    "description",
    "jurisdictiontype",
    "agency",
    "contactinfo",
    "links",
)
RECORD_ARRAYS_SCHEMA = ", ".join(
    f"{name} array<string>" for name in RECORD_ARRAY_COLUMNS
)
FETCH_SCHEMA = (
    "page_id bigint, site_id bigint, url string, html string, http_status int, redirect_to string, "
    "fetched_at timestamp_ntz"
)

SCHEMAS = {
    "crawl_sites": (
        "site_id bigint, site_name string, layout string, allowed_domains array<string>, blocked_values array<string>"
    ),
    "keywords": "keyword string",
    "start_urls": "site_id bigint, url_template string",
    "crawl_pages": FETCH_SCHEMA,
    "redesign_pages": FETCH_SCHEMA,
    "crawl_requests": (
        "request_id bigint, site_id bigint, url string, stage string, parent_url string, requested_at timestamp_ntz"
    ),
    "listing_rows": (
        "listing_id bigint, site_id bigint, url string, pos int, href string, date_text string, seen_at timestamp_ntz"
    ),
    "contact_hits": "hit_id bigint, site_id bigint, email string, url string, pos int, found_at timestamp_ntz",
    "ledger_lines": "line_id bigint, site_id bigint, value string",
    "office_records": f"record_id bigint, site_id bigint, url string, {RECORD_ARRAYS_SCHEMA}, exported_at timestamp_ntz",
    "posting_labels": "page_id bigint, relevant int",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
}
CRAWL_TABLES = ("crawl_sites", "keywords", "start_urls", "crawl_pages", "ledger_lines")


@dataclass(frozen=True)
class CrawlInputs:
    """The inputs of a crawl job: site definitions, search phrases, start URL templates and the fetch log."""

    sites: DataFrame
    keywords: DataFrame
    start_urls: DataFrame
    fetches: DataFrame

    def of_layouts(self, *layouts: str) -> "CrawlInputs":
        """Return a copy with sites filtered by layout. Pages fetched by any site remain available."""
        return replace(self, sites=self.sites.filter(F.col("layout").isin(*layouts)))


@dataclass(frozen=True)
class Tables:
    """The input tables in one data directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def read_for_parsing(self, table_name: str) -> DataFrame:
        """Read a table with enough partitions to search or parse its text in parallel.

        HTML compresses so well that a single split of a small file can take minutes to parse. Such a table is
        repartitioned across all cores; a table with enough splits keeps its partitioning.
        """
        return repartition_if_few_splits(self.read(table_name))

    @property
    def sites(self) -> DataFrame:
        return self.read("crawl_sites")

    @property
    def fetches(self) -> DataFrame:
        return self.read_for_parsing("crawl_pages")

    @property
    def ledger(self) -> DataFrame:
        """The ledger lines, stripped of the carriage returns left by CRLF files. Empty if the table is missing."""
        if not files.exists(self.spark, self.path("ledger_lines")):
            return create_empty_df(self.spark, SCHEMAS["ledger_lines"])
        return self.read("ledger_lines").withColumn("value", strip_trailing_cr("value"))

    @property
    def crawl_inputs(self) -> CrawlInputs:
        """The crawl input tables, validated by :meth:`check`."""
        self.check()
        return CrawlInputs(
            self.sites, self.read("keywords"), self.read("start_urls"), self.fetches
        )

    def check(self, *table_names: str) -> None:
        """Validate table schemas (the crawl tables by default), raising ``ValueError`` on a mismatch.

        With only a declared schema, Spark would read a missing column as nulls and the job would silently find nothing.
        """
        table_names = table_names or CRAWL_TABLES
        errors = []
        with ThreadPoolExecutor(len(table_names)) as pool:
            actual_schemas = list(pool.map(self._stored_types, table_names))
        for table_name, actual_schema in zip(table_names, actual_schemas):
            if actual_schema is None:
                errors += (
                    [] if table_name == "ledger_lines" else [f"{table_name} is missing"]
                )
                continue
            for field in StructType.fromDDL(SCHEMAS[table_name]):
                expected_type = field.dataType.simpleString()
                actual_type = actual_schema.get(field.name, "missing")
                if actual_type != expected_type:
                    errors.append(
                        f"{table_name}.{field.name} should be {expected_type} but is {actual_type}"
                    )
        if errors:
            raise ValueError(f"Unusable input in {self.folder}: {'; '.join(errors)}")

    def _stored_types(self, table_name: str) -> dict[str, str] | None:
        path = self.path(table_name)
        return (
            dict(self.spark.read.parquet(path).dtypes)
            if files.exists(self.spark, path)
            else None
        )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
