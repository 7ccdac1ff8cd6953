"""Tests comparing the built-in queries with their brute-force or SQL reference implementations."""

import pytest

from crawlsift import layouts
from crawlsift.cli import QUERIES
from crawlsift.queries import contacts, listings, records, requests
from tests.brute_force import queries as brute_force
from tests.compare import assert_matches_sql, assert_rows

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (contacts, listings, records, requests)
    for name, statement in vars(module).items()
    if name.endswith("_SQL") and not name.startswith("_")
}
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force_on_edge_cases(spark, odd_world, name):
    expected = list(getattr(brute_force, name)(odd_world))
    assert expected
    assert_rows(QUERIES[name](spark, odd_world.folder), expected)


@pytest.mark.parametrize(
    "name",
    [
        layouts.CLASSIFIEDS,
        *layouts.BOARDS,
        layouts.DIRECTORY,
        "site_paths_run",
        "search_postings",
        "plan_next_fetches",
    ],
)
def test_job_matches_brute_force_on_sample_data(spark, sample_world, name):
    assert_rows(
        QUERIES[name](spark, sample_world.folder),
        getattr(brute_force, name)(sample_world),
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)
