"""Compare query results with hand-computed rows for a few small scenarios."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelake.queries.catalog import QUERIES
from tests.builders import write_export
from tests.comparing import collect_sorted_values
from tests.stories import audit, usage, webhooks

SCENARIOS_BY_QUERY = {
    name: scenario
    for scenario in (webhooks, audit, usage)
    for name in scenario.EXPECTED
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    export_dirs = {
        scenario: write_export(tmp_path_factory.mktemp("story"), **scenario.TABLES)
        for scenario in {*SCENARIOS_BY_QUERY.values()}
    }

    def run_query(name: str) -> list:
        columns, _ = SCENARIOS_BY_QUERY[name].EXPECTED[name]
        result_df = QUERIES[name](spark, export_dirs[SCENARIOS_BY_QUERY[name]])
        return collect_sorted_values(
            spark.sql(f"SELECT {columns} FROM {{rows}}", rows=result_df)
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SCENARIOS_BY_QUERY)
def test_query_matches_hand_computed_rows(name, results):
    assert results[name].result() == SCENARIOS_BY_QUERY[name].EXPECTED[name][1]
