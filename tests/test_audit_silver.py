"""Tests for canonical audit events, their streaming jobs and their redacted export."""

from __future__ import annotations

import hashlib
import hmac
import json
from pathlib import Path

import pytest

from forgelake.jobs import audit_silver
from forgelake.plans.audit import assistant, redaction
from forgelake.runs import Run
from forgelake.sources.bronze import AUDIT
from forgelake.streaming import audit as streams
from forgelake.warehouse import Warehouse
from tests.builders import (
    at,
    make_audit_record,
    crash_before_publishing,
    make_input_df,
    write_bronze_file,
    silver,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_values

BRONZE_TABLE = "audit_records"


def make_assistant_record(
    record_type: str,
    exchange_id: str | None,
    event_time: str,
    body: str = "",
    **columns,
) -> dict:
    return make_audit_record(
        f"{record_type}-{exchange_id}",
        payload=json.dumps({"body": body}),
        record_family="assistant_usage",
        assistant_record_type=record_type,
        platform_request_id=exchange_id,
        event_timestamp=at(event_time),
        **columns,
    )


def test_incremental_load_with_crash_and_rerun_matches_single_merge(
    spark, warehouse, tmp_path
):
    def run_stream() -> None:
        streams.load_silver(
            AUDIT.stream(spark, tmp_path / "bronze"), warehouse, tmp_path / "progress"
        )

    duplicate_record = make_audit_record("a", "06-05 10:00", actor="latest")
    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        duplicate_record,
        duplicate_record,
        make_audit_record("disputed"),
        make_audit_record("b", action=""),
    )
    run_stream()
    assert collect_sorted_values(warehouse.read("audit_events"), "event_key") == [
        "a",
        "disputed",
    ]
    late_records = [
        make_audit_record("a", actor="older"),
        make_audit_record("disputed", payload="[]"),
        make_audit_record("b", payload="[]"),
    ]
    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        *late_records,
        make_assistant_record("request", "x", "06-01"),
    )
    with crash_before_publishing("audit_events"):
        run_stream()
    run_stream()
    audit_silver.run(warehouse, tmp_path / "bronze", "2026-06-01", "2026-06-01")

    assert collect_sorted_values(
        warehouse.read("audit_events"), "event_key", "actor_login", "copies"
    ) == [
        ("a", "latest", 3),
        ("b", None, 1),
    ]
    assert collect_sorted_values(
        warehouse.read("quarantined_audit_records"), "event_key", "reason"
    ) == [
        ("b", "missing_action"),
        ("disputed", "conflicting_payload_hash"),
        ("disputed", "conflicting_payload_hash"),
    ]
    full_load_warehouse = Warehouse(spark, tmp_path / "at-once")
    metrics_df = audit_silver.load(
        AUDIT.read(spark, tmp_path / "bronze"), full_load_warehouse, Run.start()
    )
    metric_columns = (
        "source_rows",
        "rows_without_action",
        "canonical_events",
        "conflicting_events",
    )
    assert collect_sorted_values(metrics_df, *metric_columns) == [(7, 1, 2, 1)]
    metadata_columns = (
        "processing_run_id",
        "merged_at",
        "quarantined_at",
        "load_number",
        "loaded_at",
    )
    for table_name in (
        "audit_events",
        "audit_event_copies",
        "quarantined_audit_records",
    ):
        assert_same_rows(
            warehouse.read(table_name).drop(*metadata_columns),
            full_load_warehouse.read(table_name).drop(*metadata_columns),
        )


def test_keep_stored_flags_conflicts_without_deleting_or_replacing_events(
    spark, warehouse, tmp_path
):
    def run_stream() -> None:
        records_df = AUDIT.stream(spark, tmp_path / "bronze")
        streams.load_silver(
            records_df, warehouse, tmp_path / "progress", keep_stored=True
        )

    sunday, monday = "06-07 23:59", "06-08 00:00"
    initial_records = [
        make_audit_record(document_id, sunday, actor="first")
        for document_id in ("again", "changed", "disputed")
    ]
    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        *initial_records,
        make_audit_record("disputed", sunday, "[]"),
    )
    later_records = [
        make_audit_record(document_id, monday, "[]", actor="later")
        for document_id in ("changed", "disputed")
    ]
    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        *later_records,
        *(make_audit_record("again", monday, action=action) for action in ("a", "")),
    )
    with crash_before_publishing("audit_silver"):
        run_stream()
    run_stream()

    assert collect_sorted_values(
        warehouse.read("audit_events"),
        "event_key",
        "actor_login",
        "copies",
        "integrity_conflict",
    ) == [
        ("again", "first", 2, False),
        ("changed", "first", 2, True),
        ("disputed", "later", 3, True),
    ]
    assert collect_sorted_values(
        warehouse.read("quarantined_audit_records"), "event_key", "reason"
    ) == [
        ("again", "missing_action"),
        ("changed", "conflicting_canonical_payload"),
        ("disputed", "conflicting_payload_hash"),
        ("disputed", "conflicting_payload_hash"),
    ]
    assert list(
        dict(
            collect_sorted_values(
                warehouse.recorded(audit_silver.JOB), "processing_run_id", "source_rows"
            )
        ).values()
    ) == [4, 4]


def test_merge_keeps_earliest_copy_and_preserves_conflict_flag(
    spark, warehouse, tmp_path
):
    batches = [
        [
            make_audit_record("flagged", actor_id=1),
            make_audit_record("late", "06-02 10:00", actor_id=2),
        ],
        [
            make_audit_record("flagged", "06-03 10:00", "[]", actor_id=2),
            make_audit_record("late", actor_id=None),
        ],
        [make_audit_record("flagged", "06-04 10:00", actor_id=3)],
    ]
    for rows in batches:
        write_bronze_file(tmp_path / "bronze", BRONZE_TABLE, *rows)
    streams.merge_first_copies(
        AUDIT.stream(spark, tmp_path / "bronze", max_files=1),
        warehouse,
        tmp_path / "progress",
    )
    first_copies_df = warehouse.read("audit_first_copies")
    assert collect_sorted_values(
        first_copies_df, "event_key", "actor_id", "integrity_conflict"
    ) == [
        ("flagged", 1, True),
        ("late", None, False),
    ]


def test_pairs_requests_with_responses_regardless_of_order_or_delay(
    spark, warehouse, tmp_path
):
    def ingest_batch(*rows: dict) -> list:
        write_bronze_file(tmp_path / "bronze", BRONZE_TABLE, *rows)
        streams.pair_requests_with_responses(
            AUDIT.stream(spark, tmp_path / "bronze"), warehouse, tmp_path / "progress"
        )
        exchanges_df = assistant.exchange_latencies(
            warehouse.read("assistant_exchanges")
        )
        return collect_sorted_values(
            exchanges_df, "platform_request_id", "status", "user_id", "latency_ms"
        )

    response = make_assistant_record("response", "x", "06-02 00:00:01.500", user_id=2)
    assert ingest_batch(response, make_assistant_record("request", None, "06-01")) == [
        ("x", "response_only", 2, None)
    ]
    later_records = [
        response,
        make_assistant_record("request", "x", "06-01 23:59:59"),
        make_assistant_record("request", "x", "08-01", user_id=9),
    ]
    assert ingest_batch(
        *later_records, make_assistant_record("request", "y", "06-01", user_id=1)
    ) == [
        ("x", "paired", None, 2500),
        ("y", "request_only", 1, None),
    ]


def test_drops_redeliveries_within_deduplication_window_without_losing_ids(
    spark, tmp_path
):
    def ingest_batch(*rows: dict) -> None:
        write_bronze_file(tmp_path / "bronze", BRONZE_TABLE, *rows)
        streams.deduplicate_records(
            AUDIT.stream(spark, tmp_path / "bronze"),
            tmp_path / "passed",
            tmp_path / "progress",
        )

    ingest_batch(
        make_audit_record("edge"),
        make_audit_record("edge", payload="[]"),
        make_audit_record("beyond"),
    )
    ingest_batch(
        make_audit_record("edge", "06-02 10:00"),
        make_audit_record("beyond", "06-02 10:00:01"),
        make_audit_record("new", "09-01"),
    )
    ingest_batch(
        make_audit_record("late", event_timestamp=at("01-01")),
        make_audit_record("edge", "06-01 09:00"),
    )
    deduplicated_df = spark.read.parquet(str(tmp_path / "passed"))
    assert collect_sorted_values(deduplicated_df, "document_id") == [
        "beyond",
        "beyond",
        "edge",
        "late",
        "new",
    ]


def test_metadata_uses_last_reported_token_counts_and_excludes_bodies(spark):
    # Synthetic assistant traffic.
    request_body = json.dumps(
        {
            "model": "m",
            "max_tokens": "64",
            "messages": [{"content": "private"}],
            "tools": {},
        }
    )
    response_body = 'data: {"model":"", "model" : "m", "output_tokens": 1, "cache_read_input_tokens": 5}\r\n'
    response_body += 'data: {"output_tokens" :9}\r\n'
    rows = [
        make_assistant_record("request", "a", "06-01", request_body, truncated=False),
        make_assistant_record(
            "response",
            "b",
            "06-01",
            response_body + "event: message_stop\r\n",
            truncated=False,
        ),
        make_assistant_record(
            "response",
            "c",
            "06-01",
            response_body + "data: event: message_stop\n",
            truncated=False,
        ),
        make_assistant_record(
            "response", "d", "06-01", "event: message_stop", truncated=True
        ),
    ]
    metadata_df = assistant.assistant_record_metadata(
        make_input_df(spark, BRONZE_TABLE, rows)
    )
    count_columns = (
        "requested_max_tokens",
        "request_message_count",
        "request_tool_count",
        "input_tokens",
        "output_tokens",
    )
    assert collect_sorted_values(
        metadata_df, "platform_request_id", "model", *count_columns, "usage_complete"
    ) == [
        ("a", "m", 64, 1, None, None, None, False),
        ("b", "m", None, None, None, None, 9, True),
        ("c", "m", None, None, None, None, 9, False),
        ("d", None, None, None, None, None, None, False),
    ]
    assert "private" not in str(collect_sorted_values(metadata_df))


def test_redaction_uses_hmac_tokens_and_does_not_leak_secret(spark, tmp_path):
    # The secret and IP address are dummy test values.
    secret = "made-up-secret"
    key = hashlib.sha256(secret.encode()).digest()

    def compute_token(message: str) -> str:
        return hmac.new(key, message.encode(), "sha256").hexdigest()

    rows = [
        make_audit_record("a", actor="ada", actor_id=7, source_ip="192.0.2.1"),
        make_audit_record("b", actor_id=8, user_id=7),
    ]
    events = silver(
        spark,
        audit_records=[
            *rows,
            make_audit_record("c"),
            make_audit_record("c", payload="[]"),
        ],
    )
    exported_df = audit_silver.export_redacted(
        events, tmp_path / "export", secret
    ).read()
    assert collect_sorted_values(
        exported_df, "event_key", "actor_token", "subject_token", "source_ip_token"
    ) == [
        ("a", compute_token("person:7"), None, compute_token("address:192.0.2.1")),
        ("b", compute_token("person:8"), compute_token("person:7"), None),
    ]
    assert not {"actor_login", "source_ip", "raw_payload"} & set(exported_df.columns)
    assert not any(
        secret.encode() in path.read_bytes()
        for path in Path(tmp_path).rglob("*")
        if path.is_file()
    )
    inner_pad = bytes(byte ^ 0x36 for byte in key).hex()
    assert (
        inner_pad
        not in get_physical_plan(redaction.redacted_events(events, secret)).lower()
    )
    with pytest.raises(ValueError):
        redaction.redacted_events(events, "")
