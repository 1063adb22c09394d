"""Tests for the webhook job: validation, deduplication, conflicts, backfills and crash recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from forgelake.jobs import webhook_silver
from forgelake.plans.webhooks import activity, deliveries, quality
from forgelake.plans.webhooks.families import FAMILIES, PUSHES
from forgelake.runs import Run
from forgelake.sources.bronze import WEBHOOKS
from forgelake.storage.lease import WriterActiveError
from forgelake.streaming import webhooks as streams
from forgelake.warehouse import Warehouse
from tests.builders import (
    at,
    crash_before_publishing,
    make_delivery,
    make_input_df,
    write_bronze_file,
    push,
    silver,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values

BRONZE_TABLE = "webhook_deliveries"


def test_validate_reports_first_failing_rule(spark):
    # Synthetic deliveries, deliberately malformed.
    undated_fields = {"received_at_epoch_ms": None, "month": "13"}
    cases = [
        ("missing_delivery_id", make_delivery("  ", None, None)),
        ("missing_event_type", make_delivery("a", " ", None)),
        ("missing_raw_payload", make_delivery("a", "push", None, **undated_fields)),
        ("invalid_json", make_delivery("a", "push", '{"ref": "ma', **undated_fields)),
        ("invalid_json", make_delivery("a", "push", "")),
        (
            "missing_received_at",
            make_delivery("a", "push", {}, signature_valid=False, **undated_fields),
        ),
        ("invalid_signature", make_delivery("a", "push", {}, signature_valid=False)),
        (
            "missing_family_domain_key",
            make_delivery("a", "push", {"ref": " ", "issue_id": 1}),
        ),
        (
            None,
            make_delivery("a", "pull_request", {"pull_request": {"id": "no number"}}),
        ),
        (None, make_delivery("a", "issue_relates_to", {"issue_id": 1})),
        (None, make_delivery("a", "check_run", {})),
        (None, make_delivery("a", "never_heard_of", [])),
    ]
    validated_df = deliveries.validate(
        make_input_df(spark, BRONZE_TABLE, (row for _, row in cases))
    )
    assert [
        fault for _, fault in collect_sorted_values(validated_df, "row_index", "fault")
    ] == [fault for fault, _ in cases]


def test_timestamps_fall_back_in_order_and_record_precision(spark):
    invalid_timestamp_payload = {
        "ref": "x",
        "head_commit": {"timestamp": "?"},
        "repository": {"pushed_at": "2026-05-01T00:00Z"},
    }
    rows = [
        make_delivery(
            " a ",
            " PUSH ",
            invalid_timestamp_payload,
            "06-01 10:00:00.123",
            signature_valid=True,
        ),
        push(
            "b",
            received_at_epoch_ms=None,
            object_modified_at=at("06-01 11:00"),
            trust_state=" imported ",
        ),
        push("c", received_at_epoch_ms=None),
    ]
    events_df = deliveries.canonical(make_input_df(spark, BRONZE_TABLE, rows))
    assert collect_sorted_values(
        events_df,
        "delivery_id",
        "received_at",
        "received_at_precision",
        "event_at",
        "trust_state",
    ) == [
        ("a", at("06-01 10:00:00.123"), "millisecond", at("05-01"), "signature_valid"),
        ("b", at("06-01 11:00"), "object_modified", at("06-01 11:00"), "imported"),
        ("c", at("06-01"), "day", at("06-01"), "legacy_unverified"),
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_deduplication_and_conflict_detection_span_event_types(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(deliveries, "_MAX_BROADCAST_IDS", broadcast_ids)
    rows = [
        push("conflict"),
        make_delivery("conflict", "ping", {}),
        push("relabelled"),
        {**push("relabelled", received="06-02"), "event_type": "ping"},
        push("kept"),
        make_delivery("kept", "issues", {}),
    ]
    assert collect_sorted_values(
        silver(spark, webhook_deliveries=rows).family(PUSHES), "delivery_id"
    ) == ["kept"]


def test_run_reconciles_row_counts_and_is_idempotent(warehouse, tmp_path):
    bronze_path = tmp_path / "bronze"
    write_bronze_file(
        bronze_path,
        BRONZE_TABLE,
        push("a"),
        push("a"),
        push("b", "one"),
        push("c"),
        push("c", "forged", signature_valid=False),
    )
    write_bronze_file(
        bronze_path,
        BRONZE_TABLE,
        push("b", "two", "06-02"),
        push("a", received="06-02"),
    )
    legacy_row = push("d", received="06-03", object_modified_at=at("06-03 07:00"))
    write_bronze_file(
        bronze_path,
        BRONZE_TABLE,
        legacy_row,
        without=["received_at_epoch_ms", "signature_valid", "trust_state"],
    )

    for run_id, expected_inserts in (("first", 3), ("second", 0)):
        (counts,) = collect_rows(webhook_silver.run(warehouse, bronze_path, run_id))
        expected = {
            "source_rows": 8,
            "canonical_rows": 3,
            "duplicate_rows": 2,
            "invalid_rows": 1,
            "batch_conflicts": 2,
        }
        assert (
            counts.items()
            >= {**expected, "push_rows": 3, "inserted_rows": expected_inserts}.items()
        )
        for table in ("events", "push_events"):
            assert collect_sorted_values(
                warehouse.read(table), "delivery_id", "received_at", "processing_run_id"
            ) == [
                ("a", at("06-02"), run_id),
                ("c", at("06-01 10:00"), run_id),
                ("d", at("06-03 07:00"), run_id),
            ]
        quarantine_df = warehouse.read("quarantined_events")
        assert collect_sorted_values(quarantine_df, "delivery_id", "reason") == [
            ("b", "conflicting_payload_hash"),
            ("b", "conflicting_payload_hash"),
            ("c", "invalid_signature"),
        ]
    assert "raw_payload" not in quarantine_df.columns
    assert all(
        "/quarantine/quarantined_events/" in file for file in quarantine_df.inputFiles()
    )


def test_empty_input_creates_all_tables(warehouse, tmp_path):
    assert collect_sorted_values(
        webhook_silver.run(warehouse, tmp_path / "nothing"), "source_rows"
    ) == [0]
    for table in (
        "events",
        "quarantined_events",
        *(family.table for family in FAMILIES),
    ):
        assert warehouse.read(table).isEmpty()


def test_backfill_reads_only_date_range_and_reports_delivery_outcomes(
    spark, warehouse, tmp_path
):
    bronze_path = tmp_path / "bronze"
    write_bronze_file(
        bronze_path,
        BRONZE_TABLE,
        push("updated"),
        push("canonical_conflict"),
        push("batch_conflict"),
        push("untouched"),
    )
    write_bronze_file(bronze_path, BRONZE_TABLE, push("unchanged", received="06-02"))
    webhook_silver.run(warehouse, bronze_path)
    relabelled_row = {**push("updated", received="06-04"), "event_type": "ping"}
    different_payload_rows = [
        push(delivery_id, "other", "06-04")
        for delivery_id in ("canonical_conflict", "batch_conflict", "inserted")
    ]
    write_bronze_file(
        bronze_path,
        BRONZE_TABLE,
        relabelled_row,
        *different_payload_rows,
        push("batch_conflict", received="06-04"),
    )
    write_bronze_file(
        bronze_path, BRONZE_TABLE, push("outside", received="06-09")
    ).write_text("not Parquet")

    outcomes = collect_sorted_values(
        webhook_silver.backfill(warehouse, bronze_path, "2026-06-02", "2026-06-05")
    )
    assert [
        (delivery_id, received_at)
        for delivery_id, outcome, received_at, *_ in outcomes
        if delivery_id == outcome
    ] == [
        ("batch_conflict", at("06-01 10:00")),
        ("canonical_conflict", at("06-01 10:00")),
        ("inserted", at("06-04")),
        ("unchanged", at("06-02")),
        ("updated", at("06-04")),
    ]
    assert warehouse.read("events").count() == 6
    assert "updated" not in collect_sorted_values(
        warehouse.read("push_events"), "delivery_id"
    )
    with pytest.raises(ValueError):
        webhook_silver.backfill(warehouse, bronze_path, "2026-06-05", "2026-06-02")


def test_backlog_load_matches_monthly_loads_after_crash_recovery(
    spark, warehouse, tmp_path
):
    monthly_batches = [
        [
            push("again"),
            push("changed"),
            push("disputed", "one"),
            push("disputed", "two"),
            push("stays"),
        ],
        [
            push("changed", "other", "07-01"),
            push("disputed", "two", "07-01"),
            *(push("stays", ref, "07-01") for ref in "xy"),
        ],
        [
            push("again", received="05-01", month="08"),
            push("changed", received="08-01"),
            push("disputed", "one", "08-01"),
        ],
    ]
    bronze_path = tmp_path / "bronze"
    monthly_warehouse = Warehouse(spark, tmp_path / "monthly")
    for rows in monthly_batches:
        write_bronze_file(bronze_path, BRONZE_TABLE, *rows)
        streams.load_silver(
            WEBHOOKS.stream(spark, bronze_path),
            monthly_warehouse,
            tmp_path / "monthly-progress",
        )

    with crash_before_publishing("push_events"):
        streams.load_silver(
            WEBHOOKS.stream(spark, bronze_path), warehouse, tmp_path / "progress"
        )
    for _ in range(2):
        streams.load_silver(
            WEBHOOKS.stream(spark, bronze_path), warehouse, tmp_path / "progress"
        )

    assert collect_sorted_values(
        warehouse.read("push_events"), "delivery_id", "ref", "received_at"
    ) == [
        ("again", "main", at("05-01")),
        ("changed", "main", at("08-01")),
        ("disputed", "two", at("07-01")),
        ("stays", "main", at("06-01 10:00")),
    ]
    audit_columns = ("processing_run_id", "normalized_at", "quarantined_at")
    for table in ("events", "push_events", "quarantined_events"):
        assert_same_rows(
            warehouse.read(table).drop(*audit_columns),
            monthly_warehouse.read(table).drop(*audit_columns),
        )
    for target_warehouse in (warehouse, monthly_warehouse):
        runs_df = target_warehouse.recorded(webhook_silver.JOB)
        assert collect_sorted_values(
            runs_df,
            "run_month",
            "source_rows",
            "canonical_rows",
            "batch_conflicts",
            "target_conflicts",
        ) == [("2026-06", 5, 3, 2, 0), ("2026-07", 4, 1, 2, 1), ("2026-08", 3, 2, 0, 1)]


def test_detects_payload_conflict_despite_xxhash64_collision(spark, warehouse):
    # Two different payloads crafted to produce an xxhash64 collision.
    rows = [
        make_delivery(
            "a",
            "push",
            f'{{"ref":"{ref}","size":1,"nonce":"xxxx{nonce}","pad":"zzzzzzzzzzzz"}}',
        )
        for ref, nonce in (("mainmain", "yyyyyyyy"), ("vvsvqolm", "Hf?:^m^="))
    ]
    bronze_df = make_input_df(spark, BRONZE_TABLE, rows)
    assert len(set(collect_sorted_values(bronze_df, "xxhash64(raw_payload)"))) == 1
    assert activity.push_activity_daily(
        silver(spark, webhook_deliveries=rows)
    ).isEmpty()
    assert collect_sorted_values(
        quality.webhook_count_reconciliation(bronze_df), "outcome"
    ) == ["conflicting_payload_hash"]
    counts_df = webhook_silver.load(bronze_df, warehouse, Run.start())
    assert collect_sorted_values(counts_df, "canonical_rows", "batch_conflicts") == [
        (0, 2)
    ]


def test_load_reads_only_target_partitions_with_redelivered_ids(spark, warehouse):
    webhook_silver.load(
        make_input_df(
            spark, BRONZE_TABLE, [push("old"), push("again", received="06-02")]
        ),
        warehouse,
        Run.start(),
    )
    pruned_files = list(
        Path(warehouse.path).glob("*/data/*/received_day=2026-06-01/*.parquet")
    )
    assert len(pruned_files) == 2
    for file in pruned_files:
        file.write_text("made unreadable by the test")
    webhook_silver.load(
        make_input_df(
            spark, BRONZE_TABLE, [push("new"), push("again", received="06-03")]
        ),
        warehouse,
        Run.start(),
    )
    assert collect_sorted_values(
        warehouse.read("push_events", ["2026-06-02", "2026-06-03"]), "received_at"
    ) == [at("06-03")]


def test_rejects_concurrent_writer(spark, warehouse):
    with warehouse.writer(webhook_silver.JOB), pytest.raises(WriterActiveError):
        webhook_silver.load(
            make_input_df(spark, BRONZE_TABLE, []),
            Warehouse(spark, warehouse.path),
            Run.start(),
        )
