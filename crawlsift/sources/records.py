"""Storage for directory records: exports and the office table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.operators.records import OFFICE_KEY, merge_records
from crawlsift.operators.skew import narrow_to, pick_per_key
from crawlsift.scratch import materialize
from crawlsift.sources.store import JSON_OPTIONS, KeyedStore, Store, save
from crawlsift.sources.tables import RECORD_ARRAY_COLUMNS, RECORD_ARRAYS_SCHEMA, SCHEMAS

CRAWLED_SCHEMA = f"site_id bigint, url string, {RECORD_ARRAYS_SCHEMA}"
EXPORT_SCHEMA = SCHEMAS["office_records"]


def write_records(
    records_df: DataFrame,
    path: str,
    format: str = "parquet",
    schema: str = EXPORT_SCHEMA,
) -> DataFrame:
    """Overwrite the export at ``path`` as ``parquet`` or ``json`` lines, and return the records read from storage."""
    options = JSON_OPTIONS if format == "json" else {}
    return Store(
        records_df.sparkSession, path, schema, format, options=options
    ).replace(records_df)


def write_validated(records_df: DataFrame, path: str) -> DataFrame:
    """Write records to ``path/accepted`` or ``path/rejected`` by their ``accepted`` flag, and read both back."""
    records_df = materialize(records_df)
    accepted_df = save(records_df.filter("accepted"), f"{path}/accepted")
    return accepted_df.unionByName(
        save(records_df.filter("accepted IS NOT TRUE"), f"{path}/rejected")
    )


class OfficeTable:
    """The latest record for every office ever seen, keyed by site and URL key."""

    def __init__(self, spark: SparkSession, path: str):
        store = Store(spark, path, f"url_key string, {CRAWLED_SCHEMA}, version bigint")
        self.table = KeyedStore(
            store, lambda df: pick_per_key(df, OFFICE_KEY, ["version"])
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "url_key", "site_id", "url", *RECORD_ARRAY_COLUMNS
        )

    def start_from(self, records_df: DataFrame) -> None:
        """Seed the table with existing records, unless it already has commits."""
        if not self.table.store.commit_count():
            self.table.store.append(records_df.withColumn("version", F.lit(0)))

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert offices, writing only new or changed records. ``updates_df`` must be materialized.

        Returns the full table with each record's change status. The result is evaluated lazily.
        """
        previous_df = self.read()
        existing_df = self.table.read(lambda df: narrow_to(df, updates_df, OFFICE_KEY))
        changed_df = updates_df.select(previous_df.columns).subtract(
            existing_df.select(previous_df.columns)
        )
        if not changed_df.isEmpty():
            self.table.upsert(
                changed_df.withColumn("version", F.lit(self.table.store.commit_count()))
            )
        return merge_records(previous_df, updates_df)
