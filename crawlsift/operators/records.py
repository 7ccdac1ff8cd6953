"""Clean, compare and version directory records. Each record describes one office with a URL and five arrays."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.text import array_or_empty, trim_space
from crawlsift.functions.urls import absolute_url
from crawlsift.operators.ordered import range_partition_rows
from crawlsift.operators.pages import with_url_key
from crawlsift.operators.skew import pick_per_key
from crawlsift.sources.tables import RECORD_ARRAY_COLUMNS

Step = Callable[[DataFrame], DataFrame]

OFFICE_KEY = ("site_id", "url_key")
# Plain-text array columns. The fifth array holds markup, which has many equivalent serializations.
TEXT_LISTS = ("description", "agency", "contactinfo", "links")


def process_records(records: DataFrame, steps: Sequence[Step] = ()) -> DataFrame:
    """Apply each step to the records in order. With no steps, return them unchanged."""
    return reduce(lambda df, step: df.transform(step), steps, records)


def tidy_lists(records: DataFrame) -> DataFrame:
    """Trim the elements of the text arrays and drop empty strings. Null arrays become empty."""
    trimmed = {
        name: F.transform(array_or_empty(name), trim_space) for name in TEXT_LISTS
    }
    return records.withColumns(
        {
            name: F.filter(texts, lambda text: text != "")
            for name, texts in trimmed.items()
        }
    )


def resolve_links(records: DataFrame) -> DataFrame:
    """Resolve each record's links to absolute URLs and deduplicate them, keeping the first occurrence."""
    return records.withColumn(
        "links",
        F.array_distinct(F.transform("links", lambda href: absolute_url("url", href))),
    )


def validate(records: DataFrame) -> DataFrame:
    """Flag a record as ``accepted`` if it has an agency and either contact info or links."""
    agency, contactinfo, links = (
        F.size(array_or_empty(name)) > 0 for name in ("agency", "contactinfo", "links")
    )
    return records.withColumn("accepted", agency & (contactinfo | links))


def latest_records(exports: DataFrame) -> DataFrame:
    """Return the latest exported record for each office, with its ``url_key``."""
    return pick_per_key(with_url_key(exports), OFFICE_KEY, ["exported_at", "record_id"])


def merge_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``. Both must have one row per site and ``url_key``.

    ``action`` is ``inserted``, ``replaced`` or ``kept``. For a replaced record, ``changed_fields`` counts the text
    arrays that differ.
    """
    old, new = (
        records.select(*OFFICE_KEY, F.struct("url", *RECORD_ARRAY_COLUMNS).alias(side))
        for side, records in (("old", existing), ("new", updates))
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    changes = sum(
        (array_or_empty(f"old.{name}") != array_or_empty(f"new.{name}")).cast("int")
        for name in TEXT_LISTS
    )
    merged = old.join(new, list(OFFICE_KEY), "full").select(
        *OFFICE_KEY,
        action.alias("action"),
        F.coalesce("new", "old").alias("record"),
        F.when(action == "replaced", changes).alias("changed_fields"),
    )
    return merged.select(*OFFICE_KEY, "action", "record.*", "changed_fields")


def record_history(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per ``version`` of each office.

    Each row has the record's arrays, ``valid_from``, ``valid_to`` and the number of ``exports``. An export starts a
    new version if any array differs from the previous export.
    """
    records = (
        with_url_key(exports)
        .select(*OFFICE_KEY, "exported_at", "record_id", *RECORD_ARRAY_COLUMNS)
        .distinct()
    )
    ordered = range_partition_rows(
        records, OFFICE_KEY, ["exported_at", "record_id"]
    ).with_previous("previous", *RECORD_ARRAY_COLUMNS)
    opens_version = F.col("previous").isNull() | (
        _record_content("") != _record_content("previous.")
    )
    versioned = ordered.with_running_total(
        "version", opens_version.cast("int")
    ).rows.withColumn("opens", opens_version)

    # Duplicate each version's first export into the previous version's group to set its valid_to without a self-join.
    close_flags = F.when(
        F.col("opens") & (F.col("version") > 1), F.lit([False, True])
    ).otherwise(F.lit([False]))
    closes_version = F.col("closes")
    first_export = F.struct(
        "record_id", F.col("exported_at").alias("valid_from"), *RECORD_ARRAY_COLUMNS
    )
    versions = (
        versioned.withColumn("closes", F.explode(close_flags))
        .groupBy(
            *OFFICE_KEY,
            (F.col("version") - closes_version.cast("int"))
            .cast("int")
            .alias("version"),
        )
        .agg(
            F.any_value(
                F.when(F.col("opens") & ~closes_version, first_export), True
            ).alias("opening"),
            F.max(F.when(closes_version, F.col("exported_at"))).alias("valid_to"),
            F.count_if(~closes_version).alias("exports"),
        )
    )
    return versions.select(*OFFICE_KEY, "version", "opening.*", "valid_to", "exports")


def _record_content(prefix: str) -> Column:
    return F.array(*(array_or_empty(prefix + name) for name in RECORD_ARRAY_COLUMNS))
