"""Tests for streaming jobs, restarted from their checkpoints between batches. All rows are synthetic."""

import shutil
import time
from datetime import timedelta
from itertools import count

import pytest

from crawlsift import run_day
from crawlsift.operators.skew import narrow_to
from crawlsift.streaming.core import read_file_stream
from crawlsift.streaming.fetches import CrawlSessions, FetchHealth, LatestOfficeRecords
from crawlsift.streaming.requests import FetchQueue, RequestFetchJoin
from tests import made_up
from tests.compare import assert_rows
from tests.made_up import NOON, make_fetch_row


def noon_plus(**offset):
    return NOON + timedelta(**offset)


class StreamHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        self.progress = f"{folder}/progress"
        self.output = f"{folder}/output"

    def deliver(self, table, rows):
        made_up.write_table(
            f"{self.folder}/{table}/{next(self.numbers)}.parquet", table, rows
        )
        return read_file_stream(self.spark, f"{self.folder}/{table}", table)

    def forget_that_the_last_batch_finished(self):
        """Delete the latest checkpoint commit to simulate a crash just after the sink write."""
        last_commit = max((self.folder / "progress" / "commits").glob("[0-9]"))
        for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
            commit_file.unlink()


@pytest.fixture
def inbox(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def sites(tables_of):
    return tables_of(crawl_sites=made_up.EdgeCaseCrawl.SITES).sites


def test_queue_drops_late_duplicates_and_excludes_offsite_requests_from_dedup(
    spark, inbox, sites
):
    queue = FetchQueue(spark, inbox.output)
    offsite_url = "http://elsewhere.example/"
    batches = [
        [(1, 2, "http://paged.test/?a&b", None, "/", NOON)] * 3000
        + [(2, 2, offsite_url, None, "/", NOON)],
        [
            (3, 2, "http://paged.test/?b&a#top", None, "/", noon_plus(days=-900)),
            (4, 2, "http://paged.test/?b&a", "results", "/", noon_plus(days=-900)),
            (5, 2, offsite_url, None, None, NOON),
        ],
    ]
    for requests in batches:
        queue.feed(
            inbox.deliver("crawl_requests", requests), sites, inbox.progress
        ).awaitTermination()
        inbox.forget_that_the_last_batch_finished()
    assert_rows(queue.read().select("request_id"), [(1,), (4,), (5,)])


def test_requests_join_fetches_regardless_of_arrival_order(spark, inbox):
    join_job = RequestFetchJoin(spark, inbox.output)

    def run_batch(requests, fetches):
        request_rows = [
            (request_id, 1, url, None, None, noon_plus(minutes=7))
            for request_id, url in requests
        ]
        requests_df = inbox.deliver("crawl_requests", request_rows)
        join_job.feed(
            requests_df, inbox.deliver("crawl_pages", fetches), inbox.progress
        ).awaitTermination()

    early_fetch = make_fetch_row(20, "/b", "", at=noon_plus(minutes=7))
    run_batch(
        [(1, "/a"), (3, "/c")],
        [
            early_fetch,
            make_fetch_row(30, "/c", "", at=noon_plus(minutes=17, microseconds=1)),
        ],
    )
    assert_rows(join_job.read(), [(1, None, None), (3, None, None)])
    late_batch = [
        make_fetch_row(10, "/a#x", "", at=noon_plus(minutes=17)),
        make_fetch_row(11, "/a", "", site_id=2, at=noon_plus(minutes=8)),
        early_fetch,
    ]
    run_batch([(1, "/a"), (2, "/b")], late_batch)
    assert_rows(join_job.read(), [(1, 10, 600_000_000), (2, 20, 0), (3, None, None)])


def test_older_or_failed_fetch_does_not_overwrite_office_record(spark, inbox, sites):
    offices = LatestOfficeRecords(spark, inbox.output)
    url = "/jur_detail.aspx?id=1"
    older = make_fetch_row(2, url, made_up.office("old"), 6)
    failed = make_fetch_row(9, url, "", 6, 500)
    batches = [[make_fetch_row(5, url, made_up.office("new"), 6)], [older, failed]]
    for fetches in batches:
        offices.feed(
            inbox.deliver("crawl_pages", fetches), sites, inbox.progress
        ).awaitTermination()
        inbox.forget_that_the_last_batch_finished()
    assert_rows(offices.read().select("page_id", "description"), [(5, ["new"])])


def test_late_fetches_update_their_hourly_event_time_window(spark, inbox):
    health = FetchHealth(spark, inbox.output)
    first_batch = [
        make_fetch_row(1, "/", ""),
        make_fetch_row(2, "/", None, status=429, at=noon_plus(days=400)),
    ]
    late_batch = [
        first_batch[0],
        make_fetch_row(3, "/", None, at=noon_plus(minutes=59)),
        make_fetch_row(4, "/", None, status=302),
    ]
    for fetches in (first_batch, late_batch):
        query = health.feed(inbox.deliver("crawl_pages", fetches), inbox.progress)
        query.awaitTermination()
        inbox.forget_that_the_last_batch_finished()
    assert "rocksdb" in query.lastProgress.json
    assert_rows(
        health.read(),
        [(1, NOON, 3, 1, 1, 0, 1), (1, noon_plus(days=400), 1, 0, 0, 1, 0)],
    )


def test_late_fetch_merges_two_sessions(spark, inbox):
    sessions = CrawlSessions(spark, inbox.output)
    url = "http://a.test/"
    after_gap_ts = noon_plus(minutes=90, microseconds=1)

    def run_batch(*fetches):
        sessions.feed(
            inbox.deliver("crawl_pages", fetches), inbox.progress
        ).awaitTermination()
        return sessions.read().drop("site_id", "host")

    first_batch = [
        make_fetch_row(1, url, ""),
        make_fetch_row(2, url, "", at=noon_plus(minutes=60)),
        make_fetch_row(3, url, "", at=after_gap_ts),
        make_fetch_row(4, "a", ""),
    ]
    assert run_batch(*first_batch).count() == 3
    inbox.forget_that_the_last_batch_finished()
    merged_df = run_batch(
        first_batch[0], make_fetch_row(5, url, None, at=noon_plus(minutes=30))
    )
    assert_rows(
        merged_df,
        [(NOON, noon_plus(minutes=60), 3, 2), (after_gap_ts, after_gap_ts, 1, 1)],
    )


@pytest.fixture
def history_read(monkeypatch):
    """Record the number of stored history rows scanned by each micro-batch."""
    row_counts = []

    def narrow_to_spy(history_df, batch_df, keys):
        row_counts.append(history_df.count())
        return narrow_to(history_df, batch_df, keys)

    for module in ("memory", "fetches", "requests"):
        monkeypatch.setattr(f"crawlsift.streaming.{module}.narrow_to", narrow_to_spy)
    return row_counts


def stream_in_batches(harness, table, batches):
    for rows in batches:
        harness.deliver(table, rows)
        # The file source orders files by modification time, so each file needs a distinct timestamp.
        time.sleep(0.05)
    return read_file_stream(
        harness.spark, f"{harness.folder}/{table}", table, files_per_batch=1
    )


def count_rows_per_commit(store):
    return [store.load([commit]).count() for commit in store.commits()]


def stream_contact_values(harness, site_id, batches):
    hit_batches = [
        [(0, site_id, email, "/", 1, NOON) for email in emails] for emails in batches
    ]
    return stream_in_batches(harness, "contact_hits", hit_batches).select(
        "site_id", "email"
    )


def test_session_and_request_join_io_does_not_grow_with_history(
    spark, inbox, history_read
):
    daily_events = [
        [(day * 72 + n, noon_plus(days=day, minutes=720 + 20 * n)) for n in range(72)]
        for day in (0, 1, 2, 4)
    ]
    fetch_batches = [
        [make_fetch_row(n, "http://a.test", "", at=ts) for n, ts in events]
        for events in daily_events
    ]
    fetches_df = stream_in_batches(inbox, "crawl_pages", fetch_batches)
    sessions = CrawlSessions(spark, inbox.output)
    sessions.feed(fetches_df, inbox.progress).awaitTermination()
    assert history_read == count_rows_per_commit(sessions.sessions.store) == [48] * 4
    assert_rows(sessions.read().select("fetches"), [(216,), (72,)])

    history_read.clear()
    request_batches = [
        [(n, 1, "http://a.test", None, None, ts) for n, ts in events]
        for events in daily_events
    ]
    join_job = RequestFetchJoin(spark, f"{inbox.output}/answers")
    join_job.feed(
        stream_in_batches(inbox, "crawl_requests", request_batches),
        fetches_df,
        f"{inbox.progress}-2",
    ).awaitTermination()
    assert history_read == count_rows_per_commit(join_job.answers.store) == [144] * 4
    assert_rows(
        join_job.read(), [(n, n, 0) for events in daily_events for n, _ in events]
    )
