"""Tests for the ML jobs, evaluated on held-out pages and synthetic sites with known templates and redesigns."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crawlsift.learning import classifiers
from crawlsift.learning.templates import cluster_layouts
from crawlsift.sources.tables import Tables
from tests import made_up
from tests.brute_force.dom import select
from tests.brute_force.queries import group_by_key
from tests.brute_force.terms import url_key
from tests.compare import assert_rows
from tests.made_up import NOON, make_fetch_row


def get_unanimous_labels(votes):
    return {
        key: labels[0]
        for key, labels in group_by_key(votes).items()
        if len(set(labels)) == 1
    }


def assign_split(page_id, label):
    return "unlabelled" if label is None else "train" if page_id % 5 else "test"


def test_relevance_is_accurate_on_held_out_pages_without_label_leakage(
    spark, sample_world, tmp_path
):
    tables = Tables(spark, sample_world.folder)
    labels_df = tables.read("posting_labels")
    result = classifiers.posting_relevance(tables.fetches, labels_df, str(tmp_path))
    labels = get_unanimous_labels(
        row for row in sample_world.rows("posting_labels") if row.relevant in (0, 1)
    )
    posting_ids = [page.page_id for page in sample_world.usable if "/job/" in page.url]
    assert_rows(
        result.pages.select("page_id", "split"),
        [(key, assign_split(key, labels.get(key))) for key in posting_ids],
    )

    is_correct = [
        row.predicted == labels[row.page_id]
        for row in result.pages.filter("split = 'test'").collect()
    ]
    reported_accuracy = result.accuracy.filter("relevant IS NULL").first().accuracy
    assert (
        reported_accuracy == pytest.approx(sum(is_correct) / len(is_correct))
        and reported_accuracy > 0.8
    )

    flipped_labels_df = labels_df.withColumn(
        "relevant", F.expr("if(page_id % 5 = 0, 1 - relevant, relevant)")
    )
    flipped_result = classifiers.posting_relevance(
        tables.fetches, flipped_labels_df, str(tmp_path)
    )
    scores, flipped_scores = (
        dict(run.pages.select("page_id", "score").collect())
        for run in (result, flipped_result)
    )
    assert flipped_scores == pytest.approx(scores, abs=1e-6)


def test_stages_are_predicted_accurately_on_held_out_pages(
    spark, sample_world, tmp_path
):
    tables = Tables(spark, sample_world.folder)
    result = classifiers.predict_page_stage(
        tables.fetches, tables.read("crawl_requests"), str(tmp_path)
    )
    logged_stages = get_unanimous_labels(
        (url_key(row.url), row.stage)
        for row in sample_world.rows("crawl_requests")
        if row.stage
    )
    stage_by_page = {
        page.page_id: logged_stages.get(key)
        for key, page in sample_world.current.items()
    }
    assert_rows(
        result.pages.drop("predicted_stage"),
        [(*item, assign_split(*item)) for item in stage_by_page.items()],
    )

    test_rows = result.pages.filter("split = 'test'").collect()
    assert sum(
        row.predicted_stage == row.logged_stage for row in test_rows
    ) > 0.9 * len(test_rows)
    stage_counts_df = result.accuracy.dropna().select("logged_stage", "test_pages")
    assert_rows(stage_counts_df, Counter(row.logged_stage for row in test_rows).items())


@pytest.mark.parametrize("stage", [None, "posting"])
def test_classifiers_handle_minimal_training_data(tables_of, tmp_path, stage):
    tables = tables_of(
        crawl_pages=[
            make_fetch_row(1, "/job/1", "<p>grip"),
            make_fetch_row(2, "/job/2", ""),
        ],
        posting_labels=[(1, 1), (2, 0), (2, 1)],
        crawl_requests=[(1, 1, "/job/1", stage, None, NOON)],
    )
    relevance = classifiers.posting_relevance(
        tables.fetches, tables.read("posting_labels"), str(tmp_path)
    )
    assert_rows(relevance.pages, [(1, "train", 0.5, 1), (2, "unlabelled", 0.5, 1)])
    stages = classifiers.predict_page_stage(
        tables.fetches, tables.read("crawl_requests"), str(tmp_path)
    )
    assert_rows(
        stages.pages.select("page_id", "predicted_stage"), [(1, stage), (2, stage)]
    )


def test_pages_are_clustered_by_template_regardless_of_content(tables_of):
    rng = random.Random(2)

    def make_rows():
        return [
            (f"/job/{rng.randrange(999)}", "Posted: 5-Feb-2024")
            for _ in range(rng.randrange(2, 9))
        ]

    templates = [
        lambda: made_up.paged_results(make_rows(), "Page 1 of 2"),
        lambda: made_up.search_page(make_rows(), "7", "1 - 7", "grip"),
        lambda: made_up.office(contact="Desk<br>" * rng.randrange(1, 5)),
        lambda: made_up.undated_results(href for href, _ in make_rows()),
    ]
    menu = "<html><head><title>x</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
    pages = [
        make_fetch_row(page_id, f"/{page_id}", menu + templates[page_id % 4]())
        for page_id in range(120)
    ]
    clustered = cluster_layouts(
        tables_of(
            crawl_pages=[*pages, *pages, make_fetch_row(-1, "/empty", "")]
        ).fetches
    ).collect()

    clusters = defaultdict(set)
    for row in clustered:
        clusters[row.template_page_id].add(row.page_id)
    assert sorted(clusters.values(), key=min) == [
        {-1},
        *(set(range(i, 120, 4)) for i in range(4)),
    ]
    for row in clustered:
        assert (
            row.template_pages == len(clusters[row.template_page_id])
            and 0 < row.similarity <= 1
        )


def get_path_template(url):
    return re.sub(r"\d+", "N", re.match("(?:[^/?#]*//[^/?#]*)?([^?#]*)", url)[1])


def test_template_clusters_have_high_purity_on_sample_data(spark, sample_world):
    markers = "toc_rows main-content resultswrapper results_title mainContent lblDescription pagecontainer".split()
    labels = {
        page.page_id: next((marker for marker in markers if marker in page.html), None)
        for page in sample_world.usable
    }
    clustered = cluster_layouts(Tables(spark, sample_world.folder).fetches).collect()
    clusters = group_by_key(
        (row.template_page_id, labels[row.page_id]) for row in clustered
    )
    assert (
        sum(max(Counter(cluster).values()) for cluster in clusters.values())
        >= 0.95 * len(clustered)
        > 20 * len(clusters)
    )
