"""Tests for the jobs' payload shuffle volume when no table qualifies for an automatic broadcast join."""

from __future__ import annotations

import random

import pytest

from forgelake.jobs import audit_silver, following, webhook_silver
from forgelake.plans.webhooks import batch, deliveries
from forgelake.runs import Run
from forgelake.storage import table as tables
from tests.builders import (
    make_audit_record,
    make_delivery,
    make_input_df,
    parse_date,
    push,
)
from tests.comparing import collect_sorted_values
from tests.measuring import NO_AUTO_BROADCAST_CONFIG, measured

BRONZE_TABLE = "webhook_deliveries"
ROWS, PAYLOAD_BYTES = 200, 20_000
TOTAL_PAYLOAD_BYTES = ROWS * PAYLOAD_BYTES


def generate_incompressible_text(seed: int) -> str:
    """Generate synthetic text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(PAYLOAD_BYTES // 2).hex()


def make_push_deliveries(
    delivery_ids, received_at: str = "06-01 10:00", salt: int = 0
) -> list[dict]:
    base_payload = {"ref": "main", "repository": {"id": 1}}
    return [
        make_delivery(
            str(n),
            "push",
            base_payload | {"note": generate_incompressible_text(n + salt)},
            received_at,
        )
        for n in delivery_ids
    ]


@pytest.fixture(autouse=True)
def every_file_counts_as_large(monkeypatch):
    monkeypatch.setattr(tables, "_LARGE_FILE_BYTES", 0, raising=False)
    monkeypatch.setattr(batch, "_MIN_ROWS_PER_FILE", 0, raising=False)


def test_audit_payloads_with_unique_ids_are_shuffled_once(spark, warehouse):
    rows = [
        make_audit_record(str(n), payload=generate_incompressible_text(n))
        for n in range(ROWS)
    ]
    edge_cases = [
        rows[0],
        make_audit_record("1", payload="another"),
        make_audit_record("no action", action=None),
    ]
    with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
        counts_df = audit_silver.load(
            make_input_df(spark, "audit_records", rows + edge_cases),
            warehouse,
            Run.start(),
            keep_stored=True,
        )
    assert collect_sorted_values(
        counts_df, "source_rows", "canonical_events", "conflicting_events"
    ) == [(ROWS + 3, ROWS - 1, 1)]
    assert collect_sorted_values(warehouse.read("audit_events"), "copies") == [1] * (
        ROWS - 2
    ) + [2]
    assert metrics.shuffled_bytes < 1.2 * TOTAL_PAYLOAD_BYTES


def test_audit_records_clustered_by_day_are_written_without_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(audit_silver, "_MIN_ROWS_PER_FILE", 0, raising=False)
    for event_ids in (range(ROWS), range(ROWS, 2 * ROWS)):
        rows = [
            make_audit_record(
                str(n),
                payload=generate_incompressible_text(n),
                source_bucket=generate_incompressible_text(n + 2 * ROWS),
            )
            for n in (0, *event_ids)
        ]
        with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
            audit_silver.load(
                make_input_df(spark, "audit_records", rows),
                warehouse,
                Run.start(),
                keep_stored=True,
            )
        assert metrics.shuffled_bytes < 0.2 * TOTAL_PAYLOAD_BYTES
    assert collect_sorted_values(warehouse.read("audit_events"), "copies") == [1] * (
        2 * ROWS - 1
    ) + [3]
    assert warehouse.read("audit_event_copies").count() == 2 * ROWS + 2


def test_load_and_partial_upsert_shuffle_payloads_once(spark, warehouse):
    events_table = warehouse.table("events")
    with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
        events_table.append(
            Run.start("first").stamp(
                deliveries.canonical(
                    make_input_df(
                        spark, BRONZE_TABLE, make_push_deliveries([0, *range(ROWS)])
                    )
                )
            )
        )
        events_table.upsert(
            Run.start("second").stamp(
                events_table.read().filter("int(delivery_id) < 5")
            )
        )
    assert (
        collect_sorted_values(events_table.read(), "processing_run_id")
        == ["first"] * (ROWS - 5) + ["second"] * 5
    )
    assert metrics.shuffled_bytes < 1.2 * TOTAL_PAYLOAD_BYTES


def test_redelivery_does_not_shuffle_other_stored_payloads(spark, warehouse):
    webhook_silver.load(
        make_input_df(spark, BRONZE_TABLE, make_push_deliveries(range(ROWS))),
        warehouse,
        Run.start(),
    )
    with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
        webhook_silver.load(
            make_input_df(spark, BRONZE_TABLE, make_push_deliveries([7], "07-01")),
            warehouse,
            Run.start(),
        )
    assert collect_sorted_values(warehouse.read("events"), "month(received_at)") == [
        6
    ] * (ROWS - 1) + [7]
    assert metrics.shuffled_bytes < 0.1 * TOTAL_PAYLOAD_BYTES


def test_redelivery_rewrites_partition_with_few_small_files_without_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "_LARGE_FILE_BYTES", 10 * TOTAL_PAYLOAD_BYTES)
    webhook_silver.load(
        make_input_df(spark, BRONZE_TABLE, make_push_deliveries(range(ROWS))).coalesce(
            2
        ),
        warehouse,
        Run.start(),
    )
    with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
        webhook_silver.load(
            make_input_df(spark, BRONZE_TABLE, make_push_deliveries([7], "07-01")),
            warehouse,
            Run.start(),
        )
    assert collect_sorted_values(warehouse.read("events"), "month(received_at)") == [
        6
    ] * (ROWS - 1) + [7]
    assert metrics.shuffled_bytes < 0.1 * TOTAL_PAYLOAD_BYTES


def test_rewrite_still_compacts_partition_with_many_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_LARGE_FILE_BYTES", 10 * TOTAL_PAYLOAD_BYTES)
    table = tables.Table(spark, tmp_path, tables.TableLayout(("id",), "day"))
    df = spark.range(0, 24, numPartitions=12).selectExpr(
        "id", "DATE '2026-06-01' AS day"
    )
    table.append(df, by_day=True)
    updates_df = spark.range(1, numPartitions=1).selectExpr(
        "id", "DATE '2026-07-01' AS day"
    )
    table.replace_keys(updates_df, updates_df.select("id"), by_day=True)
    assert collect_sorted_values(table.read(), "month(day)") == [6] * 23 + [7]
    assert len(table.read_days(["2026-06-01"]).inputFiles()) == 1


def test_duplicates_and_conflicts_are_counted_without_shuffling_other_payloads(
    spark, warehouse
):
    rows = make_push_deliveries([0, *range(ROWS)]) + make_push_deliveries(
        [1], salt=ROWS
    )
    with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
        counts_df = webhook_silver.load(
            make_input_df(spark, BRONZE_TABLE, rows), warehouse, Run.start()
        )
    assert collect_sorted_values(
        counts_df, "canonical_rows", "duplicate_rows", "batch_conflicts"
    ) == [(ROWS - 1, 1, 2)]
    assert metrics.shuffled_bytes < 0.1 * TOTAL_PAYLOAD_BYTES


def test_backfill_excludes_conflicts_without_shuffling_other_payloads(spark, warehouse):
    warehouse.table("events").append(
        Run.start().stamp(
            deliveries.canonical(
                make_input_df(spark, BRONZE_TABLE, make_push_deliveries([0], salt=1))
            )
        )
    )
    with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
        outcomes_df = webhook_silver.reload(
            make_input_df(spark, BRONZE_TABLE, make_push_deliveries(range(ROWS))),
            warehouse,
            Run.start(),
        )
    assert collect_sorted_values(outcomes_df, "outcome") == ["canonical_conflict"] + [
        "inserted"
    ] * (ROWS - 1)
    assert metrics.shuffled_bytes < 0.1 * TOTAL_PAYLOAD_BYTES


def test_refresh_does_not_shuffle_index_rows_of_other_deliveries(spark, warehouse):
    initial_rows = [
        push(str(n), object_path=generate_incompressible_text(n)) for n in range(ROWS)
    ]
    for rows in (initial_rows, [push("0", received="07-01")]):
        webhook_silver.load(
            make_input_df(spark, BRONZE_TABLE, rows), warehouse, Run.start()
        )
        with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
            following.refresh_derived_tables(
                warehouse, ["family_activity_daily"], Run.start()
            )
    expected = [(parse_date("06-01"), ROWS - 1), (parse_date("07-01"), 1)]
    assert (
        collect_sorted_values(
            warehouse.read("family_activity_daily"), "event_day", "deliveries"
        )
        == expected
    )
    assert metrics.shuffled_bytes < 0.1 * TOTAL_PAYLOAD_BYTES


def test_audit_merge_does_not_shuffle_lineage_of_other_events(spark, warehouse):
    initial_rows = [
        make_audit_record(str(n), source_object_key=generate_incompressible_text(n))
        for n in range(ROWS)
    ]
    for rows in (initial_rows, [make_audit_record("0", "07-01 10:00")]):
        with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
            audit_silver.load(
                make_input_df(spark, "audit_records", rows),
                warehouse,
                Run.start(),
                keep_stored=True,
            )
    assert collect_sorted_values(warehouse.read("audit_events"), "copies") == [1] * (
        ROWS - 1
    ) + [2]
    assert metrics.shuffled_bytes < 0.1 * TOTAL_PAYLOAD_BYTES


def test_hourly_audit_aggregation_groups_only_events_with_duplicates(spark, warehouse):
    rows = [
        make_audit_record(
            str(n % ROWS), source_object_key=generate_incompressible_text(n)
        )
        for n in range(ROWS + 1)
    ]
    audit_silver.load(
        make_input_df(spark, "audit_records", rows), warehouse, Run.start()
    )
    with measured(spark, NO_AUTO_BROADCAST_CONFIG) as metrics:
        following.refresh_derived_tables(
            warehouse, ["audit_activity_hourly"], Run.start()
        )
    assert collect_sorted_values(
        warehouse.read("audit_activity_hourly"), "events", "duplicate_deliveries"
    ) == [(ROWS, 1)]
    assert metrics.shuffled_bytes < 0.1 * TOTAL_PAYLOAD_BYTES
