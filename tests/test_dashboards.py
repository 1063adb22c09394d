"""Tests that date ranges filter on each report's own date column, regardless of arrival time."""

from __future__ import annotations

import pytest

from forgelake.dashboards import DASHBOARDS, build_dashboard_series
from forgelake.days import DayRange
from forgelake.queries.cross_source import CHARTED_DAYS, dashboard_range_run
from forgelake.queries.sql import Statement, load_statements
from forgelake.reports import Inputs
from tests.builders import (
    make_audit_record,
    make_delivery,
    write_bronze_file,
    parse_date,
    push,
)
from tests.comparing import DuckDB, collect_sorted_values

JUNE = DayRange(parse_date("06-01"), parse_date("06-30"))


def test_dashboard_series_match_reports_within_date_range(spark, sample_dir):
    duckdb = DuckDB(sample_dir)
    statements = load_statements()
    expected = {}
    out_of_range_predicate = f"normalized_at::DATE NOT BETWEEN '{CHARTED_DAYS.start}' AND '{CHARTED_DAYS.end}'"
    duckdb.rows(
        Statement(
            f"DELETE FROM audit_rows WHERE {out_of_range_predicate}",
            statements["audit_event_lineage"].relations,
        )
    )
    for panel in (panel for panels in DASHBOARDS.values() for panel in panels):
        for row in (
            row
            for row in duckdb.rows(statements[panel.report])
            if row[panel.day] in set(CHARTED_DAYS)
        ):
            measure_columns = [
                name for name in row if name not in (panel.day, panel.label)
            ]
            for measure in panel.totals or measure_columns:
                key = (panel.report, row[panel.day], row.get(panel.label), measure)
                running_total = (
                    expected.get(key, 0) if panel.report == "push_activity_daily" else 0
                )
                expected[key] = (
                    None
                    if row[measure] is None
                    else running_total + float(row[measure])
                )
    actual = collect_sorted_values(dashboard_range_run(spark, sample_dir))
    assert len(actual) == len(expected) and {
        row[:4]: row[4] for row in actual
    } == pytest.approx(expected)


def test_late_deliveries_and_conflicts_apply_to_original_event_day(spark, tmp_path):
    def make_job_delivery(
        delivery_id: str, completed_at: str, received_at: str
    ) -> dict:
        workflow_job = {
            "id": len(delivery_id),
            "status": "completed",
            "completed_at": f"2026-{completed_at}",
        }
        return make_delivery(
            delivery_id,
            "workflow_job",
            {"workflow_job": workflow_job},
            received_at,
            action="completed",
        )

    write_bronze_file(
        tmp_path,
        "webhook_deliveries",
        make_job_delivery("early", "05-31T23:59:59", "06-01"),
        push("disputed"),
        push("sound"),
    )
    write_bronze_file(
        tmp_path,
        "webhook_deliveries",
        make_job_delivery("late", "06-30T23:59:59", "08-01"),
        push("disputed", "other", "08-01"),
    )
    inputs = Inputs(spark, {"webhook_deliveries": tmp_path})
    assert collect_sorted_values(
        inputs.report_for("job_timing_daily", JUNE), "completion_day", "jobs"
    ) == [(parse_date("06-30"), 1)]
    assert collect_sorted_values(
        inputs.report_for("push_activity_daily", JUNE), "push_deliveries"
    ) == [1]
    assert collect_sorted_values(
        inputs.report_for("deliveries_by_action", JUNE), "delivery_count"
    ) == [1, 2]
    with pytest.raises(ValueError, match="no days"):
        inputs.report_for("pull_request_time_to_close", JUNE)


def test_top_ten_is_ranked_within_range_and_other_partitions_are_pruned(
    spark, tmp_path
):
    write_bronze_file(
        tmp_path,
        "audit_records",
        *(
            make_audit_record(category, action_category=category)
            for category in "abcdefghijk"
        ),
    )
    write_bronze_file(
        tmp_path,
        "audit_records",
        *(
            make_audit_record(document_id, "07-01", action_category="k")
            for document_id in "axyz"
        ),
    )
    write_bronze_file(
        tmp_path, "audit_records", make_audit_record("unread", "08-01")
    ).write_text("made unreadable by the test")
    inputs = Inputs(spark, {"audit_records": tmp_path})
    series_df = build_dashboard_series(inputs, JUNE, ["audit"]).filter(
        "report = 'audit_top_categories_daily'"
    )
    assert collect_sorted_values(series_df, "label") == list("abcdefghij")
    with pytest.raises(ValueError, match="none of the dashboards"):
        build_dashboard_series(inputs, names=["other"])
