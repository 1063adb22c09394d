"""Compare every query that has a SQL equivalent against DuckDB, using fuzzed sample tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelake.queries.catalog import QUERIES
from forgelake.queries.sql import load_statements
from tests.comparing import DuckDB, assert_same_rows, collect_rows
from tests.distorting import write_fuzzed_export

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    return write_fuzzed_export(sample_dir, tmp_path_factory.mktemp("distorted"))


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, data_dir)), QUERIES[name]
            )
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def duckdb(data_dir):
    return DuckDB(data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, results, duckdb):
    expected = duckdb.rows(STATEMENTS[name])
    actual = results[name].result()
    assert_same_rows(actual, expected)
    assert list(actual[0]) == list(expected[0])
