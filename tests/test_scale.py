"""Scalability tests: skewed keys are split, broadcasts are bounded, and HTML is not shuffled."""

import re
from datetime import date
from itertools import accumulate, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crawlsift import files, scratch
from crawlsift.cli import QUERIES
from crawlsift.operators import skew
from crawlsift.operators.links import expand_searches
from crawlsift.operators.ordered import range_partition_rows
from crawlsift.operators.paginate import paginate_numbered
from crawlsift.operators.seen import label_seen
from crawlsift.plans.crawl import Days
from crawlsift.plans.runs import CONTACT_JOBS, find_contacts, read_crawl
from crawlsift.reports.health import compute_selector_health
from crawlsift.sources.tables import Tables
from tests import made_up
from tests.compare import assert_rows, collect_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DAY = Days.only(date(2024, 2, 28))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    return " ".join(
        re.findall(r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out)
    )


@pytest.fixture
def as_on_a_cluster(settings, monkeypatch):
    settings(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(Tables, "read_for_parsing", Tables.read)


@pytest.mark.parametrize(
    "name",
    "select_values select_matches extract_rows extract_links first_match recover_dates pairing_audit".split(),
)
def test_pages_are_parsed_once_before_any_shuffle(
    spark, odd_dir, as_on_a_cluster, capsys, name
):
    df = QUERIES[name](spark, odd_dir)
    assert get_executed_plan(df).count("EvalPython") == 1
    shuffled_columns = get_shuffled_columns(df, capsys)
    assert shuffled_columns and "html#" not in shuffled_columns


@pytest.mark.parametrize(
    "name", ["extract_emails", "require_match", "route_by_date", "follow_links"]
)
def test_email_url_and_date_queries_use_no_python_udfs(spark, odd_dir, name):
    assert "Python" not in get_executed_plan(QUERIES[name](spark, odd_dir))


def test_label_seen_uses_no_python_udfs_or_windows(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    plan = get_executed_plan(
        label_seen(tables.read("contact_hits"), tables.ledger, "email", ["hit_id"])
    )
    assert "Aggregate" in plan and not re.search("Python|Window", plan)


def test_normalize_html_scans_each_table_once_without_hash_partitioning(
    spark, odd_dir, as_on_a_cluster
):
    plan = get_executed_plan(QUERIES["normalize_html"](spark, odd_dir))
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*html#", plan)) == 2
        and "hashpartitioning" not in plan
    )


def test_crawl_hops_use_equi_joins_without_reading_raw_fetches(
    spark, odd_dir, as_on_a_cluster
):
    crawl = read_crawl(Tables(spark, odd_dir).crawl_inputs, CONTACT_JOBS, DAY)
    for job in CONTACT_JOBS:
        assert not re.search(
            "Cartesian|NestedLoop|Python|html#|SinglePartition",
            get_executed_plan(job.contacts(crawl)),
        )


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_selector_health_parses_only_start_pages(
    tables_of, tripwire, as_on_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    listing = made_up.undated_results(["/job/1"])
    tables = tables_of(
        crawl_sites=[(4, "a", "undated_board", ["a.test"], None)],
        start_urls=[(4, "http://a.test/")],
        crawl_pages=[
            made_up.make_fetch_row(1, "http://a.test/", listing, 4),
            made_up.make_fetch_row(
                2, "http://a.test/", made_up.link("/moved") + tripwire, 4
            ),
            made_up.make_fetch_row(3, "http://a.test/job/1", listing + tripwire, 4),
        ],
    )
    assert_rows(
        compute_selector_health(tables.crawl_inputs).select(
            "site_id", "fetches", "barren"
        ),
        [(4, 2, 1)],
    )


def test_skew_join_splits_skewed_partition(spark, settings):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    settings(NO_AUTOMATIC_BROADCAST | skew_join_conf)
    ids_df = spark.range(0, 30_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "id", "sha1(string(id)) AS load", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew.skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert sum(row["count"] for row in joined_df.collect()) == 10_000**2 + 20_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_hot_key_stays_ordered_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(900).selectExpr("if(id % 3 > 0, 4, id % 10) AS key", "id")
    ordered = range_partition_rows(skewed_df, ["key"], ["id"])
    assert ordered.sliced.filter("key = 4").select("_slice").distinct().count() > 3

    expected = []
    for key in range(10):
        ids = [
            row_id for row_id in range(900) if (4 if row_id % 3 else row_id % 10) == key
        ]
        expected += zip(ids, [None, *ids], accumulate(ids))
    result_df = (
        ordered.with_previous("previous", "id")
        .with_running_total("total", F.col("id"))
        .rows
    )
    assert_rows(result_df.select("id", "previous.id", "total"), expected)


@pytest.mark.parametrize("limit", [100, 3])
def test_explode_choices_returns_same_rows_below_and_above_inline_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(skew, "INLINE_VALUES", limit)
    words_df = spark.range(20).selectExpr("string(id % 10) AS word")
    exploded_df = skew.explode_choices(
        spark.range(4), words_df, "word", only_if=F.col("id") > 0
    )
    assert_rows(exploded_df, [(0, None), *product((1, 2, 3), "0123456789")])
    assert not re.search("Cartesian|NestedLoop", get_executed_plan(exploded_df))


def test_tables_above_size_threshold_are_not_broadcast(
    spark, odd_dir, settings, monkeypatch
):
    settings(NO_AUTOMATIC_BROADCAST)
    tables = Tables(spark, odd_dir)
    hits_df = tables.read("contact_hits")
    sites_df = tables.sites.filter("site_id < 3")

    def build_join():
        return skew.join_small_table(
            skew.narrow_to(hits_df, sites_df, ["site_id"]),
            sites_df,
            ["site_id"],
            "left_semi",
        )

    broadcast_join_df = build_join()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    assert "Broadcast" in get_executed_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_executed_plan(build_join())
    assert_rows(build_join(), collect_rows(broadcast_join_df))


def test_parallelize_scan_reads_each_row_once_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1)
    source_df = scratch.materialize(
        spark.range(0, 200, numPartitions=1).selectExpr(
            "id", "nullif(id % 90, 0) AS key"
        )
    )
    parallelized_df = skew.parallelize_scan(source_df, "key")
    assert_rows(parallelized_df, collect_rows(source_df))
    assert (
        parallelized_df.select(F.spark_partition_id()).distinct().count()
        == skew.TASKS_PER_CORE
    )
    assert "Exchange" not in get_executed_plan(parallelized_df)


def test_large_pagination_generates_all_pages_across_partitions(spark):
    searches_df = spark.createDataFrame(
        [("/a?q", 250_001), ("/b?q", 0), ("/c?q", None)], "url string, last int"
    )
    pages_df = paginate_numbered(searches_df, "last").withColumn(
        "task", F.spark_partition_id()
    )
    stats_df = pages_df.selectExpr(
        "count(*)", "count(DISTINCT url)", "max(page_no)", "count(DISTINCT task)"
    )
    total, distinct, max_page_no, tasks = stats_df.first()
    assert total == distinct == max_page_no == 250_001
    assert tasks > 1 or spark.sparkContext.defaultParallelism == 1


def test_expand_searches_distributes_small_input_across_partitions(spark):
    places_df = spark.range(200).selectExpr("string(id % 100) AS city")
    keywords_df = spark.range(5).selectExpr("string(id) AS keyword")
    df = expand_searches(
        places_df, "city", keywords_df, "{place}?{keyword}"
    ).withColumn("task", F.spark_partition_id())
    total, distinct, tasks = df.selectExpr(
        "count(*)", "count(DISTINCT url)", "count(DISTINCT task)"
    ).first()
    assert total == distinct == 500
    assert tasks > 1 or spark.sparkContext.defaultParallelism == 1


def test_jobs_handle_huge_page_count_without_enumerating_pages(tables_of):
    search_url = "http://ads.test" + made_up.SEARCH_PATH_TEMPLATE.format("grip")
    sixth_page_url = "http://ads.test/search/sss?s=500&catAbb=sss&query=grip&sort=rel"
    pages = {
        "http://paged.test/s?q=grip": made_up.paged_results([], "Page 1 of 999999999"),
        "http://paged.test/s?page=70000&q=grip": made_up.paged_results(
            [("/job/1", "2/28/2024")]
        ),
        "http://paged.test/job/1": "kim@one.test",
        "http://ads.test/": made_up.city_index(["http://ads.test"]),
        search_url: made_up.search_page([], "999999999", "1 - 100", "grip"),
        sixth_page_url: made_up.search_page([("/7", "Feb 28")], None, "1 - 1"),
        "http://ads.test/reply/7": made_up.reply_form("ann@two.test"),
    }
    tables = tables_of(
        crawl_sites=made_up.EdgeCaseCrawl.SITES,
        keywords=[("grip",)],
        start_urls=[(2, "http://paged.test/s?q={}"), (1, "http://ads.test/")],
        crawl_pages=[
            made_up.make_fetch_row(page_id, *page)
            for page_id, page in enumerate(pages.items())
        ],
    )
    jobs = CONTACT_JOBS[:2]
    contacts_df = find_contacts(read_crawl(tables.crawl_inputs, jobs, DAY), jobs)
    assert_rows(
        contacts_df.select("site_id", "email"),
        [(1, "ann@two.test"), (2, "kim@one.test")],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    written_files = scratch.materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in written_files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_replace_materialized_deletes_only_previous_state(spark, tmp_path):
    previous_df = scratch.materialize(spark.range(3))
    current_df = scratch.replace_materialized(previous_df, previous_df.filter("id > 0"))
    assert current_df.count() == 2 and not files.exists(
        spark, previous_df.inputFiles()[0]
    )
    with pytest.raises(ValueError):
        files.remove_temporary(spark, str(tmp_path))
