"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from forgelake.queries.catalog import QUERIES
from forgelake.queries.workspace import EXPORTED_AT, get_export_silver
from forgelake.reports import REPORTS
from forgelake.sources.exports import read_export
from forgelake.sources.schemas import BY_TABLE
from tests.comparing import get_physical_plan

PARAMETERS = {
    "user_client_usage": {"client": "any"},
    "inactive_licensed_users": {"as_of": EXPORTED_AT},
}
INPUT_TABLE_REPORTS = [
    name
    for name, (_, inputs) in REPORTS.items()
    if set(inputs) <= {"silver", *BY_TABLE}
]


@pytest.fixture
def without_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("without_automatic_broadcasts")
@pytest.mark.parametrize("name", INPUT_TABLE_REPORTS)
def test_report_avoids_cross_joins_python_udfs_collect_aggregates_and_payload_shuffles(
    spark, sample_dir, name
):
    report, inputs = REPORTS[name]
    tables = (
        (
            get_export_silver(spark, sample_dir)
            if table == "silver"
            else read_export(spark, sample_dir, table)
        )
        for table in inputs
    )
    plan = get_physical_plan(report(*tables, **PARAMETERS.get(name, {})))
    assert not re.search(
        "Cartesian|BroadcastNestedLoop|BatchEvalPython|collect_list|collect_set", plan
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert not any(
        re.search(r"\b(raw_payload|body)#", columns) for columns in shuffle_inputs
    )


def test_payload_is_parsed_once_for_all_fields_and_filters(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["time_to_merge_daily"](spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, sample_dir):
    assert "EqualTo(action,api.request)" in get_physical_plan(
        QUERIES["api_request_outcomes"](spark, sample_dir)
    )
    read_schema = "ReadSchema: struct<event_type:string,repository:struct<full_name:string>,sender:struct<login:string>>"
    assert read_schema in get_physical_plan(
        QUERIES["top_repositories"](spark, sample_dir)
    )


def test_hot_keys_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        QUERIES["audit_delay_daily"](spark, sample_dir)
    )
    assert "partial_max_by" in get_physical_plan(
        QUERIES["push_activity_daily"](spark, sample_dir)
    )
