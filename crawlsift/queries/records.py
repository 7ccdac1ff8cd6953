"""Queries that export, upsert, clean and version directory records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.operators import records
from crawlsift.operators.records import Step
from crawlsift.plans.directory import Directory
from crawlsift.queries import sql_terms as sql
from crawlsift.queries.defaults import output_folder
from crawlsift.scratch import materialize
from crawlsift.sources import records as stored
from crawlsift.sources.store import save
from crawlsift.sources.tables import RECORD_ARRAY_COLUMNS, Tables

CLEANING_STEPS = (records.tidy_lists, records.resolve_links, records.validate)


def write_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the office records as JSON Lines and Parquet, then read back and return both exports."""
    exports = Tables(spark, data_dir).read("office_records").distinct()
    base_dir = output_folder(spark, out_dir)
    json_records, parquet_records = (
        stored.write_records(exports, f"{base_dir}/{fmt}", fmt).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt in ("json", "parquet")
    )
    return json_records.union(parquet_records)


WRITE_RECORDS_SQL = (
    "SELECT DISTINCT unnest(['json', 'parquet']) AS file_format, * FROM office_records"
)


def upsert_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a new directory crawl into the office table, which is initialized from the latest exported records."""
    tables, job = Tables(spark, data_dir), Directory()
    updates = materialize(job.records(job.read(tables.crawl_inputs)))
    offices = stored.OfficeTable(spark, f"{output_folder(spark, out_dir)}/offices")
    offices.start_from(records.latest_records(tables.read("office_records")))
    return offices.upsert(updates)


def process_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Sequence[Step] = CLEANING_STEPS,
) -> DataFrame:
    """Apply processing steps to the office records and write accepted and rejected records separately."""
    exports = (
        Tables(spark, data_dir)
        .read("office_records")
        .select("record_id", "url", *records.TEXT_LISTS)
        .distinct()
    )
    processed = records.process_records(
        exports.withColumn("accepted", F.lit(True)), steps
    )
    return stored.write_validated(processed, output_folder(spark, out_dir))


def record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table of office records and return each version's validity interval."""
    history = records.record_history(Tables(spark, data_dir).read("office_records"))
    return save(history, f"{output_folder(spark, out_dir)}/history").drop(
        *RECORD_ARRAY_COLUMNS
    )


RECORD_HISTORY_SQL = f"""
WITH exports AS (
    SELECT DISTINCT record_id, site_id, {sql.url_key("url")} AS url_key, exported_at,
           [{", ".join(f"coalesce({name}, [])" for name in RECORD_ARRAY_COLUMNS)}] AS content
    FROM office_records
), compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER office AS opens
    FROM exports WINDOW office AS (PARTITION BY site_id, url_key ORDER BY exported_at, record_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY site_id, url_key ORDER BY exported_at, record_id)::INT AS version
    FROM compared
)
SELECT site_id, url_key, version, max(record_id) FILTER (opens) AS record_id, min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY site_id, url_key ORDER BY version) AS valid_to, count(*) AS exports
FROM numbered
GROUP BY site_id, url_key, version
"""
