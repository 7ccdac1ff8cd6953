"""Tests for stored tables, ledgers and page dumps. Email addresses and corrupt lines are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crawlsift.operators.pages import current_pages, usable_fetches
from crawlsift.operators.skew import pick_per_key
from crawlsift.sources.ledger import Ledger, describe_ledger_files, read_ledger
from crawlsift.sources.pages import PageIntake, PageSnapshot, read_pages
from crawlsift.sources.records import OfficeTable
from crawlsift.sources.tables import SCHEMAS, Tables
from tests.compare import assert_rows
from tests.made_up import NOON, EdgeCaseCrawl, make_fetch_row


def contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_legacy_table_format_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "0000000000.append.0123456789ab.import").touch()
    with pytest.raises(ValueError, match="earlier format"):
        Ledger(spark, str(tmp_path)).read()


def test_office_table_upsert_writes_only_changed_records(spark, tmp_path):
    offices = OfficeTable(spark, str(tmp_path))
    keys_df = spark.range(100).selectExpr(
        "string(id) AS url_key", "1L AS site_id", "'old' AS url"
    )
    initial_df = keys_df.to(offices.read().schema)
    offices.start_from(initial_df)
    updated_df = initial_df.withColumn("url", F.expr("if(url_key = '7', 'new', url)"))
    offices.upsert(updated_df)
    offices.upsert(updated_df)
    store = offices.table.store
    assert [store.load([commit]).count() for commit in store.commits()] == [100, 1]
    assert_rows(offices.read().groupBy("url").count(), [("old", 99), ("new", 1)])


def test_text_ledger_preserves_line_order_across_files_and_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "1000",
        }
    )
    lines_df = (
        spark.range(3000)
        .selectExpr("id AS line_id", "id % 2 AS site_id", "string(id) AS value")
        .repartition(5)
    )
    numbered_df = (
        Ledger(spark, str(tmp_path), "text").start_from(lines_df).numbered_lines()
    )
    assert_rows(
        numbered_df,
        [(line_id % 2, str(line_id), line_id // 2 + 1) for line_id in range(3000)],
    )


@pytest.mark.parametrize("format", ["parquet", "text"])
def test_ledger_deduplicates_new_values_and_preserves_existing_lines(
    spark, tmp_path, tables_of, format
):
    old_rows = [
        (1, 2, "kim@one.test\r"),
        (2, 2, "kim@one.test"),
        (3, 2, ""),
        (4, 2, "press@paged.test"),
        (5, 2, "a\rb"),
    ]
    tables = tables_of(crawl_sites=EdgeCaseCrawl.SITES, ledger_lines=old_rows)
    ledger = (
        Ledger(spark, str(tmp_path), format)
        .start_from(tables.ledger)
        .start_from(tables.ledger)
    )
    files_before = contents(tmp_path)

    new_rows = [(2, "Kim@one.test"), (4, "kim@one.test"), (2, "a")]
    contacts_df = spark.createDataFrame(
        [(2, "kim@one.test"), *new_rows, *new_rows], "site_id bigint, email string"
    )
    assert_rows(ledger.add(contacts_df), new_rows)
    assert_rows(ledger.add(contacts_df), [])
    assert ledger.read().count() == len(old_rows) + len(new_rows)
    assert files_before.items() <= contents(tmp_path).items()

    ledger.compact(tables.sites)
    assert_rows(
        ledger.read().select("site_id", "value"),
        [(2, "kim@one.test"), (2, "a\rb"), *new_rows],
    )


def test_text_ledger_quarantines_values_with_line_breaks_once(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "text")
    invalid_rows = [(1, "a\nb"), (1, "c\r")]
    for _ in range(2):
        assert_rows(
            ledger.add(
                spark.createDataFrame(invalid_rows, "site_id bigint, email string")
            ),
            [],
        )
    assert_rows(ledger.quarantine.read(), invalid_rows)


@pytest.mark.parametrize("found", [[], [(1, "a")]])
def test_text_ledger_skips_quarantine_write_without_line_breaks(spark, tmp_path, found):
    ledger = Ledger(spark, str(tmp_path), "text")
    assert_rows(
        ledger.add(
            spark.createDataFrame(found, "site_id bigint, email string").limit(
                len(found)
            )
        ),
        found,
    )
    assert ledger.quarantine.commit_count() == 0


def test_text_ledgers_are_imported_with_any_line_ending(spark, tmp_path):
    for site_id, text in ((1, b"a\r\nb\ra\n\nA "), (2, b"")):
        (tmp_path / f"site_id={site_id}").mkdir()
        (tmp_path / f"site_id={site_id}" / "contacts.txt").write_bytes(text)
    stats_df = describe_ledger_files(spark.range(1, 4).toDF("site_id"), str(tmp_path))
    assert_rows(
        stats_df, [(1, True, 5, 1, 3, 1), (2, True, 0, 0, 0, 0), (3, False, 0, 0, 0, 0)]
    )


def test_missing_ledger_is_empty_but_corrupt_ledger_raises(spark, tmp_path, settings):
    assert (
        read_ledger(spark, f"{tmp_path}/none").isEmpty()
        and Tables(spark, str(tmp_path)).ledger.isEmpty()
    )
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    (tmp_path / "site_id=1").mkdir()
    (tmp_path / "site_id=1" / "contacts.txt.gz").write_text("not compressed")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_ledger(spark, str(tmp_path)).collect()


def test_ingest_splits_dump_into_valid_and_quarantined_records(spark, tmp_path):
    html = "<p>é\r\n\x08🎬"
    valid = {
        "page_id": 1,
        "site_id": 7,
        "url": "http://a.test/",
        "html": html,
        "http_status": 200,
    }
    valid["fetched_at"] = "2024-02-28T12:00:00.25"
    corrupt = [
        json.dumps(valid)[:-1],
        "",
        "[1]",
        "null",
        json.dumps(valid) + "x",
        str(valid),
    ]
    invalid_fields = {
        "bad_url": {"url": "http://a .test/"},
        "failed": {"http_status": None},
        "no_body": {"html": None},
    }
    rejected = [
        (outcome, 7, json.dumps(valid | override))
        for outcome, override in invalid_fields.items()
    ]
    (tmp_path / "dump.jsonl").write_text(
        "\n".join([json.dumps(valid), *corrupt, *(line for *_, line in rejected)])
    )

    store = PageIntake(spark, f"{tmp_path}/intake")
    counts_df = store.load(f"{tmp_path}/dump.jsonl")
    expected_with_html = [
        (outcome, 7, 1, len(html)) for outcome in ("accepted", "bad_url", "failed")
    ]
    assert_rows(
        counts_df,
        [*expected_with_html, ("no_body", 7, 1, 0), ("corrupt", None, len(corrupt), 0)],
    )
    assert_rows(
        store.pages(),
        [
            make_fetch_row(
                1, "http://a.test/", html, 7, at=NOON.replace(microsecond=250_000)
            )
        ],
    )
    assert_rows(
        store.quarantined(), [*rejected, *(("corrupt", None, line) for line in corrupt)]
    )


def test_read_pages_supports_batch_and_streaming(spark, tmp_path):
    (tmp_path / "pages.json").write_text(
        '{"page_id": 1, "url": "http://a.test/", "unknown": 2}'
    )
    assert_rows(
        read_pages(spark, str(tmp_path), "json"),
        [(1, None, "http://a.test/", None, None, None, None)],
    )
    assert read_pages(spark, str(tmp_path), "json", streaming=True).isStreaming


def test_snapshot_keeps_latest_usable_fetch_regardless_of_load_order(spark, tmp_path):
    earlier_ts = datetime(2024, 2, 1)
    failed, older = make_fetch_row(9, "/a?x&y", "error", status=500), make_fetch_row(
        2, "/a?y&x#z", "old", at=earlier_ts
    )
    batches = [[make_fetch_row(5, "/a?x&y", "new")] * 2, [failed, older]]
    snapshot = PageSnapshot(spark, str(tmp_path))
    for batch in (*batches, batches[0]):
        snapshot.upsert(spark.createDataFrame(batch, SCHEMAS["crawl_pages"]))
    assert_rows(snapshot.read(), [("/a?x&y", 5, 1, "/a?x&y", "new", NOON, earlier_ts)])
    assert_rows(
        current_pages(usable_fetches(snapshot.as_fetches())).select("page_id"), [(5,)]
    )


def test_schema_validation_rejects_mismatched_inputs(spark, tmp_path):
    spark.range(1).select(F.col("id").cast("int").alias("site_id")).write.parquet(
        f"{tmp_path}/start_urls.parquet"
    )
    expected_error = "keywords is missing; start_urls.site_id should be bigint but is int; start_urls.url_template"
    with pytest.raises(ValueError, match=expected_error):
        Tables(spark, str(tmp_path)).check("ledger_lines", "keywords", "start_urls")
