"""Tests that jobs recover from executor loss without relying on executor-local state."""

from __future__ import annotations

from forgelake.jobs import usage_silver
from forgelake.operators.components import connected_components
from forgelake.plans.usage.tables import USERS
from forgelake.runs import Run
from tests.builders import make_envelope, make_input_df
from tests.comparing import collect_sorted_values


def test_connected_components_resumes_from_staged_iteration(spark, losses):
    edges_df = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted_values(connected_components(edges_df, edges_per_task=20)) == [
        (node, 0) for node in range(61)
    ]
    assert len(losses) > 6


def test_upsert_recomputes_lost_cached_rows(spark, warehouse, losses):
    for collected_at, user_ids in (("09-05", (1, 2)), ("09-06", (2, 3))):
        rows = [
            make_envelope("users", {"user_id": user_id}, collected_at)
            for user_id in user_ids
        ]
        usage_silver.load_table(
            make_input_df(spark, "usage_envelopes", rows), warehouse, Run.start(), USERS
        )
    assert collect_sorted_values(
        warehouse.read(USERS.name), "user_id", "day(collection_date)"
    ) == [(1, 5), (2, 6), (3, 6)]
