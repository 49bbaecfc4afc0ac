"""Tests that compare every SQL-expressible query against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from careroll.catalog import expected_sql, find_queries
from careroll.errors import MissingInputError
from tests.support import assert_matches_sql

QUERIES = find_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]
QUERIES_REQUIRING_DOWNLOAD = [
    "csv_scan_quoted",
    "history_backfill",
    "licensing_trend",
    "snapshot_land",
    "transform_run",
]
COMPARISONS = [
    (dir_fixture, name)
    for dir_fixture in ("sample_dir", "odd_dir", "empty_dir")
    for name in QUERIES_WITH_SQL
    if not (dir_fixture == "empty_dir" and name in QUERIES_REQUIRING_DOWNLOAD)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each is too small to saturate Spark."""
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (dir_fixture, name): pool.submit(
            assert_matches_sql,
            spark,
            QUERIES[name],
            request.getfixturevalue(dir_fixture),
        )
        for dir_fixture, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), COMPARISONS)
def test_query_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", QUERIES_REQUIRING_DOWNLOAD)
def test_query_raises_on_missing_input_file(spark, empty_dir, name):
    with pytest.raises(MissingInputError):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
