"""Tests for gold, current-state and child tables, quality gates, and reports over stored silver tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from forgelake.days import DayRange
from forgelake.jobs import (
    audit_silver,
    following,
    gold,
    quality,
    usage_silver,
    webhook_silver,
)
from forgelake.operators.rules import QualityGateError
from forgelake.plans import correlation
from forgelake.plans.usage.tables import SOURCES
from forgelake.plans.webhooks import children, pull_requests
from forgelake.queries.sql import load_statements
from forgelake.reports import REPORTS, Inputs
from forgelake.runs import Run
from forgelake.sources.bronze import AUDIT
from forgelake.sources.exports import read_export
from forgelake.streaming import audit as streams
from forgelake.warehouse import StoredSilver
from tests.builders import (
    at,
    make_audit_record,
    make_delivery,
    make_input_df,
    write_bronze_file,
    parse_date,
    push,
    silver,
)
from tests.comparing import (
    DuckDB,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_sorted_values,
)


def pull_request(
    delivery_id: str, pull_request_id: int, updated_at: str | None, **fields
) -> dict:
    pull_request = {
        "id": pull_request_id,
        "updated_at": updated_at and at(updated_at).isoformat(),
        **fields,
    }
    return make_delivery(
        delivery_id,
        "pull_request",
        {"pull_request": pull_request, "repository": {"id": 1}},
    )


def test_reports_over_stored_silver_match_reference_sql(spark, warehouse, sample_dir):
    read_sample = partial(read_export, spark, sample_dir)
    webhook_silver.load(read_sample("webhook_deliveries"), warehouse, Run.start())
    audit_silver.load(read_sample("audit_records"), warehouse, Run.start())
    usage_silver.load(
        {source: read_sample(f"{source}_envelopes") for source in SOURCES},
        warehouse,
        Run.start(),
    )
    paths = {
        table: f"{sample_dir}/{table}.parquet"
        for table in ("action_classes", "usage_windows")
    }

    def run_report(report_name: str) -> list[dict]:
        parameters = {"client": "termpal"} if report_name == "user_client_usage" else {}
        return collect_rows(
            Inputs(spark, paths, warehouse).report(report_name, **parameters)
        )

    report_names = [
        report_name
        for report_name, (_, inputs) in REPORTS.items()
        if "silver" in inputs
    ]
    duckdb = DuckDB(sample_dir)
    statements = load_statements()
    with ThreadPoolExecutor(4) as pool:
        for report_name, actual in zip(
            report_names, pool.map(run_report, report_names)
        ):
            expected = duckdb.rows(statements[report_name])
            assert_same_rows(
                ({column: row[column] for column in expected[0]} for row in actual),
                expected,
            )
    for report_name in ("repository_activity_daily", "dim_repository", "dim_actor"):
        assert "raw_payload" not in get_physical_plan(
            Inputs(spark, paths, warehouse).report(report_name)
        )


def test_refresh_overwrites_only_requested_days_but_reads_lookback_window(
    spark, warehouse
):
    def make_clone_record(document_id: str, day: str, **columns) -> dict:
        return make_audit_record(
            document_id, action="git.clone", event_timestamp=at(day), **columns
        )

    def load_records(*records: dict) -> None:
        audit_silver.load(
            make_input_df(spark, "audit_records", records), warehouse, Run.start()
        )

    load_records(
        make_clone_record("a", "06-01"),
        make_clone_record("b", "06-29"),
        make_clone_record("c", "06-30"),
    )
    gold.refresh_table(warehouse, "git_activity_daily", {})
    load_records(
        make_clone_record("d", "06-01"), make_clone_record("c", "06-30", payload="[]")
    )
    gold.refresh_table(
        warehouse,
        "git_activity_daily",
        {},
        DayRange(parse_date("06-29"), parse_date("06-30")),
    )
    assert collect_sorted_values(
        warehouse.read("git_activity_daily"),
        "event_day",
        "events",
        "baseline",
        "volume_ratio",
    ) == [
        (parse_date("06-01"), 1, 0.0, None),
        (parse_date("06-29"), 1, 2 / 28, 14.0),
    ]


def test_incremental_gold_refresh_matches_full_rebuild(spark, warehouse, tmp_path):
    def stream_events(*events: tuple[str, str, str, str]) -> None:
        rows = [
            make_audit_record(
                document_id,
                payload=payload,
                action=action,
                event_timestamp=at(day),
                repository_id=1,
            )
            for document_id, action, day, payload in events
        ]
        write_bronze_file(tmp_path / "bronze", "audit_records", *rows)
        stream_df = AUDIT.stream(spark, tmp_path / "bronze")
        streams.load_silver(
            stream_df,
            warehouse,
            tmp_path / "progress",
            classes_path=tmp_path / "classes",
        )

    access_class = {
        "classification_version": 1,
        "action": "repo.access",
        "risk_category": "r",
        "governance_class": "access",
    }
    write_bronze_file(tmp_path / "classes", "action_classes", access_class)
    stream_events(
        ("a", "git.push", "06-29", "{}"),
        ("b", "git.push", "08-01", "{}"),
        ("c", "repo.access", "06-01", "{}"),
    )
    (unaffected_segment,) = (
        warehouse.table("git_activity_daily")
        .version()
        .segments_of([parse_date("08-01")])
    )
    stream_events(
        ("late", "git.push", "06-01", "{}"),
        ("c", "repo.access", "06-01", "[]"),
        ("d", "repo.access", "06-02", "{}"),
    )

    assert (
        unaffected_segment in warehouse.table("git_activity_daily").version().segments
    )
    assert collect_sorted_values(
        warehouse.read("privileged_changes_daily"), "event_day"
    ) == [parse_date("06-02")]
    for table_name in following.AUDIT_GOLD:
        paths = {
            "action_classes": tmp_path / "classes",
            "audit_records": tmp_path / "bronze",
        }
        assert_same_rows(
            warehouse.read(table_name),
            Inputs(spark, paths, warehouse).report(table_name),
        )


def test_upsert_ignores_late_arriving_older_state(spark, warehouse):
    batches = [
        [pull_request("reopened", 1, "06-03"), pull_request("undated", 2, None)],
        [
            pull_request("closed", 1, "06-02"),
            pull_request("dated", 2, "06-01", created_at="2026-05-01T00:00:00Z"),
        ],
    ]
    for rows in batches:
        states_df = pull_requests.pull_requests_current(
            silver(spark, webhook_deliveries=rows)
        )
        gold.write_derived_table(warehouse, "pull_requests_current", states_df)
    assert collect_sorted_values(
        warehouse.read("pull_requests_current"), "delivery_id"
    ) == ["dated", "reopened"]


def test_child_table_write_is_idempotent_with_null_key_columns(spark, warehouse):
    labels = [{"name": " bug "}, {"name": "bug"}, {"id": 1}, {"name": ""}]
    rows = [
        make_delivery("a", "issues", {"issue": {"id": 5, "labels": labels}}, "06-15")
    ]
    for _ in range(2):
        gold.write_derived_table(
            warehouse,
            "issue_labels",
            children.issue_labels(silver(spark, webhook_deliveries=rows)),
        )
    assert collect_sorted_values(
        warehouse.read("issue_labels"), "label_id", "label_name"
    ) == [(None, "bug"), (1, None)]
    assert (
        warehouse.read(
            "issue_labels", DayRange(parse_date("06-15"), parse_date("06-15"))
        ).count()
        == 2
    )


def test_merge_correlation_window_bounds_are_inclusive(spark):
    event_times = [
        "06-09 11:59:59",
        "06-09 12:00",
        "06-11 12:00",
        "06-11 12:00:01",
        "06-20",
    ]
    access_changes = [
        make_audit_record(
            event_time,
            action="repo.update_member",
            repository_id=1,
            event_timestamp=at(event_time),
        )
        for event_time in event_times
    ]
    access_changes[-1]["pull_request_id"] = 7
    merge_deliveries = [pull_request("a", 7, "06-10", merged_at="2026-06-10T12:00:00Z")]
    silver_tables = silver(
        spark, audit_records=access_changes, webhook_deliveries=merge_deliveries
    )
    access_class = {
        "classification_version": 1,
        "action": "repo.update_member",
        "governance_class": "access",
    }

    near_merges_df = correlation.privileged_changes_near_merges(silver_tables)
    assert collect_sorted_values(near_merges_df.drop("repository_id")) == [
        (parse_date("06-09"), 2, 1),
        (parse_date("06-11"), 2, 1),
        (parse_date("06-20"), 1, 0),
    ]
    correlation_df = correlation.pr_audit_correlation_daily(
        silver_tables, make_input_df(spark, "action_classes", [access_class])
    )
    measures = (
        "pull_requests_merged",
        "access_changes",
        "heuristic_changes",
        "direct_percent",
    )
    assert collect_sorted_values(correlation_df, "day(event_day)", *measures) == [
        (9, 0, 2, 1, 0.0),
        (10, 1, 0, 0, None),
        (11, 0, 2, 1, 0.0),
        (20, 0, 1, 0, 100.0),
    ]


def test_failed_quality_gate_still_persists_results(spark, warehouse):
    bronze_df = make_input_df(
        spark, "webhook_deliveries", [push("a", signature_valid=True), push("b")]
    )
    webhook_silver.load(bronze_df, warehouse, Run.start())
    run_quality_gate = partial(
        quality.gate_webhooks, bronze_df, StoredSilver(warehouse), warehouse
    )
    assert collect_sorted_values(
        run_quality_gate(Run.start(), {"signature": 0.5}).filter("failed > 0")
    ) == [("signature", "all", 2, 1)]

    events_table = warehouse.table("events")
    run = Run.start()
    events_table.replace_days(events_table.read().filter("delivery_id = 'a'"))
    with pytest.raises(QualityGateError, match="family_reference"):
        run_quality_gate(run)
    assert collect_sorted_values(
        warehouse.recorded(quality.WEBHOOK_GATE, run).filter("failed > 0"), "rule"
    ) == ["family_reference"]


def test_audit_quality_gate_enforces_configured_threshold(spark, warehouse):
    rows = [make_audit_record("a"), make_audit_record("a", payload="[]")]
    inputs = make_input_df(spark, "audit_records", rows), silver(
        spark, audit_records=rows
    )
    with pytest.raises(QualityGateError, match="payload_conflict"):
        quality.gate_audit(*inputs, warehouse, Run.start(), {"payload_conflict": 0.0})
    with pytest.raises(ValueError, match="no rule payload_conflicts"):
        quality.gate_audit(*inputs, warehouse, Run.start(), {"payload_conflicts": 0.0})
