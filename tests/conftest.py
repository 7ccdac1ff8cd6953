import os
from uuid import uuid4

import pyarrow as pa
import pytest

from crawlsift.functions import markup
from crawlsift.session import build_session
from crawlsift.sources.tables import Tables
from tests.brute_force.world import CrawlModel
from tests.made_up import EdgeCaseCrawl, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and counts the shuffle records written by its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def count_shuffle_records(action):
        jvm_context.setJobGroup(group := uuid4().hex, "", False)
        try:
            action()
        finally:
            jvm_context.clearJobGroup()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in tracked_stages
        )

    return count_shuffle_records


@pytest.fixture
def tripwire(monkeypatch):
    """Return a sentinel HTML comment that fails any job that parses a page containing it."""
    sentinel = "<!--not to be parsed-->"
    original_repair = markup.repair

    def repair_or_raise(html):
        if sentinel in html:
            raise ValueError(f"needlessly parsed: {html}")
        return original_repair(html)

    monkeypatch.setattr(markup, "repair", repair_or_raise)
    return sentinel


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EdgeCaseCrawl(seed=1).tables)


@pytest.fixture(scope="session")
def odd_world(odd_dir):
    return CrawlModel(odd_dir)


@pytest.fixture(scope="session")
def sample_world(sample_dir):
    return CrawlModel(sample_dir)


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that writes each table's rows to a temporary directory and opens it as ``Tables``."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture(scope="session")
def evaluate(spark):
    """Return a function that evaluates an expression for each input, bound to the string columns ``a``, ``b``, ..."""

    def evaluate_expression(expression, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        columns = {
            name: pa.array(values, pa.string())
            for name, values in zip("abc", zip(*rows))
        }
        return [
            row[0]
            for row in spark.createDataFrame(pa.table(columns))
            .select(expression)
            .collect()
        ]

    return evaluate_expression
