"""Tests for the usage job: validation, late-arriving collections, backfills and restarts."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from forgelake.jobs import usage_silver
from forgelake.plans.usage import records
from forgelake.plans.usage.tables import USAGE_TABLES, USERS
from forgelake.queries.usage import usage_silver_incremental
from forgelake.sources.bronze import ENVELOPES
from forgelake.storage.table import SchemaMismatchError
from forgelake.streaming import usage as streams
from tests.builders import (
    at,
    crash_before_publishing,
    make_envelope,
    make_input_df,
    write_bronze_file,
    silver,
    write_export,
)
from tests.comparing import collect_rows, collect_sorted_values

BILLING = "billing_envelopes"
USAGE = "usage_envelopes"


def make_user_report(
    user_id: int, collection_time: str = "09-05 08:00", report: str = "09-01", **fields
) -> dict:
    return make_envelope(
        "users",
        {"enterprise_id": "e", "user_id": user_id, **fields},
        collection_time,
        report,
    )


def test_validation_reports_first_failed_check(spark):
    # Synthetic envelopes, deliberately malformed.
    cases = [
        (
            "missing_report_day",
            make_envelope(None, None, report_day="2026-13-45", collection_date=None),
        ),
        (
            "missing_collection_date",
            make_envelope(None, None, collection_date="unknown"),
        ),
        ("missing_raw_payload", make_envelope(None, None)),
        ("invalid_raw_payload", make_envelope(None, '{"user_id": 1')),
        ("unsupported_usage_report_type", make_envelope(None, {})),
        ("missing_enterprise_id", make_envelope("enterprise", {"enterprise_id": " "})),
        ("missing_user_id", make_envelope("user_teams", {"user_id": "nobody"})),
        ("missing_repository_id", make_envelope("repositories", {"repository_id": 1})),
        ("missing_team_id", make_envelope("user_teams", {}, user_id=1)),
        (
            None,
            make_envelope(
                "user_teams", {"team_id": "2"}, user_id=1, collected_at="later"
            ),
        ),
    ]
    validated_df = records.validate(
        make_input_df(spark, USAGE, (row for _, row in cases)), "usage"
    )
    assert [
        error for _, error in collect_sorted_values(validated_df, "position", "fault")
    ] == [error for error, _ in cases]


def test_empty_and_zero_values_are_distinct_from_missing_and_null(spark):
    rows = [
        make_user_report(1),
        make_user_report(2, totals_by_client=None, distinct_mcp_use_count=None),
        make_user_report(3, totals_by_client=[], distinct_mcp_use_count=0),
        make_user_report(
            4,
            totals_by_client=[{"client": "c", "new_key": True}],
            distinct_mcp_use_count="40",
        ),
    ]
    users_df = silver(spark, usage_envelopes=rows).usage(
        USERS, "user_id", "totals_by_client_json", "distinct_mcp_use_count"
    )
    assert collect_sorted_values(users_df.drop("report_day")) == [
        (1, None, None),
        (2, None, None),
        (3, "[]", 0),
        (4, '[{"client":"c","new_key":true}]', 40),
    ]


def test_run_keeps_latest_collection_and_is_idempotent(warehouse, tmp_path):
    def make_billing_item(collection_time: str, amount: float, **columns) -> dict:
        return make_envelope(
            "ai_credit", {}, collection_time, net_amount=amount, **columns
        )

    write_bronze_file(
        tmp_path / "billing",
        BILLING,
        make_billing_item("09-02", 1, model=None),
        make_billing_item("09-02", 0.1, sku="omitted later"),
    )
    write_bronze_file(
        tmp_path / "billing",
        BILLING,
        make_billing_item("09-03", 2, model=""),
        make_billing_item("09-03", 5, sku=None),
        make_billing_item("09-03", 6, sku=None),
    )
    for _ in range(2):
        (counts,) = collect_rows(
            usage_silver.run(warehouse, tmp_path / "billing", tmp_path / "no usage")
        )
        expected = {
            "billing_source_rows": 5,
            "usage_source_rows": 0,
            "quarantined_rows": 2,
            "billing_usage_daily_rows": 2,
        }
        assert counts.items() >= expected.items()
        assert collect_sorted_values(
            warehouse.read("billing_usage_daily"), "net_amount", "model"
        ) == [
            (Decimal("0.1"), None),
            (2, ""),
        ]
        assert collect_sorted_values(
            warehouse.read("quarantined_records"), "reason", "records"
        ) == [("missing_sku", 2)]
    assert all(
        warehouse.read(table.name).isEmpty()
        for table in USAGE_TABLES
        if table.source == "usage"
    )


def test_backlog_load_matches_sequential_weekly_runs(spark, tmp_path):
    rng = random.Random(3)
    weeks = [at("09-06 23:00"), at("09-07"), at("09-14"), at("09-27")]
    rows = [
        make_user_report(user_id, rng.choice(["09-05", "09-06"]), copy=copy_index)
        | {
            "collected_at": rng.choice(
                [None, None, "2026-09-06T08:00Z", "2026-09-06T09:00Z"]
            )
        }
        | {"object_modified_at": rng.choice(weeks), "object_path": rng.choice("ab")}
        for user_id in range(400)
        for copy_index in range(rng.randint(1, 6))
    ]
    expected: dict[int, dict] = {}
    for week in weeks:
        weekly_rows = (row for row in rows if row["object_modified_at"] == week)
        sorted_rows = sorted(
            weekly_rows,
            key=lambda row: (
                row["collection_date"],
                row["collected_at"] or "",
                row["object_path"],
            ),
        )
        for user_id, row in {
            json.loads(row["raw_payload"])["user_id"]: row for row in sorted_rows
        }.items():
            if user_id not in expected or _is_fresher(row, expected[user_id]):
                expected[user_id] = row

    result_df = usage_silver_incremental(
        spark, write_export(tmp_path, usage_envelopes=rows)
    )
    assert collect_sorted_values(result_df, "raw_payload") == sorted(
        row["raw_payload"] for row in expected.values()
    )


def test_late_arriving_collection_does_not_overwrite_newer_records(
    spark, warehouse, tmp_path
):
    def process_available_files() -> None:
        sources = (
            ENVELOPES[source].stream(spark, tmp_path / source)
            for source in ("billing", "usage")
        )
        streams.load_silver(*sources, warehouse, tmp_path / "progress")

    write_bronze_file(
        tmp_path / "usage", USAGE, make_user_report(1, "09-08", loc_added_sum=8)
    )
    process_available_files()
    write_bronze_file(
        tmp_path / "usage",
        USAGE,
        make_user_report(1, "09-05", loc_added_sum=5),
        make_user_report(2, "09-05", loc_added_sum=5),
    )
    write_bronze_file(
        tmp_path / "billing", BILLING, make_envelope("premium_request", {})
    )
    with crash_before_publishing("repository_usage_daily"):
        process_available_files()
    process_available_files()
    assert collect_sorted_values(
        warehouse.read(USERS.name), "user_id", "loc_added_sum"
    ) == [(1, 8), (2, 5)]
    runs_df = warehouse.recorded(usage_silver.JOB)
    assert collect_sorted_values(
        runs_df, "sum(billing_source_rows)", "sum(usage_source_rows)"
    ) == [(1, 3)]


def test_backfill_populates_new_column_only_within_date_range(
    spark, warehouse, tmp_path
):
    for day in ("09-01", "09-02"):
        write_bronze_file(
            tmp_path / "usage",
            USAGE,
            make_user_report(1, report=day, totals_by_client=[]),
        )
    old_schema_df = records.get_latest_records(
        ENVELOPES["usage"].read(spark, tmp_path / "usage"), USERS
    ).drop("totals_by_client_json")
    warehouse.table(USERS.name).append(
        old_schema_df.selectExpr("*", "'kept' AS unknown_column")
    )
    with pytest.raises(SchemaMismatchError):
        usage_silver.validate_schema(warehouse, USERS)

    usage_silver.backfill(
        warehouse, tmp_path / "billing", tmp_path / "usage", "2026-09-02", "2026-09-03"
    )
    assert collect_sorted_values(
        warehouse.read(USERS.name),
        "day(report_day)",
        "totals_by_client_json",
        "unknown_column",
    ) == [(1, None, "kept"), (2, "[]", "kept")]
    with pytest.raises(ValueError, match="366"):
        usage_silver.backfill(
            warehouse,
            tmp_path / "billing",
            tmp_path / "usage",
            "2025-01-01",
            "2026-01-02",
        )


def _is_fresher(incoming: dict, existing: dict) -> bool:
    if incoming["collection_date"] != existing["collection_date"]:
        return incoming["collection_date"] > existing["collection_date"]
    return (
        None not in (incoming["collected_at"], existing["collected_at"])
        and incoming["collected_at"] >= existing["collected_at"]
    )
