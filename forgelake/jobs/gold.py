"""Rebuild tables derived from silver: gold aggregates, dimensions, current-state tables and child tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from forgelake.days import DayRange, filter_by_day_range
from forgelake.operators.merge import not_older
from forgelake.plans.webhooks.actions import RUN_STATE_ORDER
from forgelake.plans.webhooks.pull_requests import STATE_ORDER
from forgelake.reports import Inputs
from forgelake.warehouse import DAILY_GOLD_TABLES, Warehouse

AGGREGATES = (*DAILY_GOLD_TABLES, "audit_activity_hourly")
DIMENSIONS = ("dim_repository", "dim_actor")
CHILD_TABLES = (
    "push_commits",
    "workflow_job_labels",
    "issue_labels",
    "pull_request_reviewers",
)
# Maps each current-state table to the update condition that prevents older state from overwriting newer state.
STATE_TABLES = {
    "pull_requests_current": not_older(STATE_ORDER),
    "workflow_runs_current": not_older(RUN_STATE_ORDER),
}
DERIVED_TABLES = (*AGGREGATES, *DIMENSIONS, *CHILD_TABLES, *STATE_TABLES)


def refresh_table(
    warehouse: Warehouse,
    name: str,
    paths: Mapping[str, str],
    days: DayRange | None = None,
) -> None:
    """Rebuild a derived table from stored silver and the directories in ``paths``, in full or for ``days``.

    Child and state tables need only the deliveries received on those days. Aggregates and dimensions
    read all of silver, because a late-arriving event may have been received on any later day.
    """
    if name not in DERIVED_TABLES:
        raise ValueError(
            f"{name} is none of the derived tables: {', '.join(DERIVED_TABLES)}"
        )
    inputs = Inputs(
        warehouse.spark,
        paths,
        warehouse,
        None if name in (*AGGREGATES, *DIMENSIONS) else days,
    )
    write_derived_table(warehouse, name, inputs.report(name), days)


def write_derived_table(
    warehouse: Warehouse, name: str, df: DataFrame, days: DayRange | None = None
) -> None:
    """Write the result of the report ``name`` to its table.

    Keyed tables are upserted. Aggregates are overwritten, in full or only for ``days``. The date filter
    is pushed down to the silver scan wherever the report's logic allows it.
    """
    table = warehouse.table(name)
    if name in AGGREGATES:
        table.replace_days(
            filter_by_day_range(df, table.layout.day_of or table.layout.day, days), days
        )
    else:
        table.upsert(df, STATE_TABLES.get(name))
