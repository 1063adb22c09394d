"""Tests that reconciliation detects missing rows and backlog deadlines use business hours. All data is synthetic."""

from __future__ import annotations

import json
from datetime import timezone

import pytest

from forgelake.jobs import audit_silver, monitoring, webhook_silver
from forgelake.jobs.audit_bronze import AuditBronze
from forgelake.operators.rules import QualityGateError
from forgelake.queries import audit, cross_source, webhooks
from forgelake.runs import Run
from tests.builders import (
    at,
    make_audit_object,
    make_envelope,
    make_input_df,
    write_bronze_file,
    to_epoch_millis,
    parse_date,
    push,
    write_export,
)
from tests.comparing import collect_sorted_values


def make_request(
    request_id: int, delivery_id: str | None, body: str, request_time: str = "06-01"
) -> dict:
    headers = {
        "content_type": "application/json",
        "delivery_header": delivery_id,
        "event_header": "push",
    }
    return {
        "request_id": request_id,
        "request_time_epoch_ms": to_epoch_millis(request_time),
        "body": body,
        **headers,
    }


def make_event(document_id: str, **fields) -> dict:
    return {
        "@timestamp": to_epoch_millis("06-01"),
        "_document_id": document_id,
        "action": "repo.create",
        **fields,
    }


def test_webhook_reconciliation_counts_each_request_once_by_received_day(
    spark, tmp_path
):
    main_body = '{"ref": "main"}'
    conflicting_body = '{"ref": "other"}'
    request_args = [
        ("a", main_body),
        (" a ", main_body, "06-02"),
        ("a", main_body, "06-02"),
        ("b", main_body),
        ("b", conflicting_body, "06-02"),
    ]
    request_args += [("a", "{}"), (None, main_body), (None, main_body), ("c", "[")]
    export_dir = write_export(
        tmp_path,
        webhook_requests=[
            make_request(request_id, *args)
            for request_id, args in enumerate(request_args)
        ],
    )
    assert collect_sorted_values(
        webhooks.webhook_receiver_reconciliation(spark, export_dir)
    ) == [
        (parse_date("06-01"), 6, 1, 5, 2, 3, 1, 0, 1, True),
        (parse_date("06-02"), 3, 0, 3, 2, 0, 1, 1, 1, True),
    ]


def test_webhook_reconciliation_flags_delivery_missing_from_silver(
    spark, warehouse, tmp_path, caplog
):
    webhook_silver.run(warehouse, tmp_path / "bronze")
    write_bronze_file(tmp_path / "bronze", "webhook_deliveries", push("a"))
    requests_df = make_input_df(spark, "webhook_requests", [make_request(1, "a", "{}")])
    reconciliation_df = monitoring.reconcile_webhooks(
        requests_df, tmp_path / "errors", tmp_path / "bronze", warehouse, Run.start()
    )
    assert collect_sorted_values(
        reconciliation_df, "bronze_rows", "silver_rows", "duplicate_rows", "balanced"
    ) == [(1, 0, 0, False)]
    assert "missed its objective" in caplog.text


def test_audit_reconciliation_counts_each_record_once_by_source_file(spark, tmp_path):
    response_event = make_event(
        "answer", type="response", event_id="e", endpoint="/v1", body=""
    )
    first_file_records = [
        make_event("again"),
        make_event("disputed"),
        make_event("blank", action=""),
        response_event,
        {"undated": True},
        7,
    ]
    objects = [
        *[make_audit_object("a", json.dumps(first_file_records))] * 2,
        make_audit_object(
            "b",
            json.dumps(
                [
                    make_event("again"),
                    make_event("again"),
                    make_event("disputed", actor="x"),
                ]
            ),
        ),
        make_audit_object("c", "{"),
        make_audit_object("d", "[]"),
    ]
    reconciliation_df = audit.audit_source_reconciliation(
        spark, write_export(tmp_path, audit_objects=objects)
    )
    assert collect_sorted_values(reconciliation_df.drop("version_id")) == [
        ("a.json.log.gz", None, 6, 2, 4, 1, 1, 1, 0, 1, 0, True),
        ("b.json.log.gz", None, 3, 0, 3, 0, 0, 1, 1, 1, 0, True),
        ("c.json.log.gz", "invalid_gzip_or_json", *[0] * 9, True),
        ("d.json.log.gz", None, *[0] * 9, True),
    ]


def test_audit_reconciliation_passes_after_replay_but_fails_on_missing_event(
    spark, warehouse, tmp_path
):
    objects_df = make_input_df(
        spark,
        "audit_objects",
        [
            make_audit_object(
                "a", json.dumps([make_event("kept"), make_event("lost"), 7])
            )
        ],
    )
    bronze = AuditBronze(warehouse, str(tmp_path / "bronze"), str(tmp_path / "refused"))
    for _ in range(2):
        bronze.load(objects_df, Run.start())
    audit_silver.run(warehouse, bronze.bronze_path)
    assert collect_sorted_values(
        monitoring.reconcile_audit(objects_df, bronze, Run.start()), "silver_events"
    ) == [2]

    events_table = warehouse.table("audit_events")
    events_table.replace_days(events_table.read().filter("event_key = 'kept'"))
    with pytest.raises(QualityGateError, match="a.json.log.gz"):
        monitoring.reconcile_audit(objects_df, bronze, Run.start())


def test_quarantine_backlog_overdue_check_excludes_weekends(spark, tmp_path):
    friday = "09-25 12:00"
    thursday = "09-24 23:59"
    monday = at("09-28 12:00").replace(tzinfo=timezone.utc)
    invalid_signature_deliveries = [
        ("open", friday),
        ("late", "09-25 11:59:59"),
        ("resolved", thursday),
    ]
    export_dir = write_export(
        tmp_path,
        webhook_deliveries=[
            *(
                push(delivery_id, received=received_at, signature_valid=False)
                for delivery_id, received_at in invalid_signature_deliveries
            ),
            push("resolved"),
            push("undated", received_at_epoch_ms=None, year=None),
        ],
        audit_objects=[make_audit_object("broken", "{", arrived_at=at("09-26"))] * 2,
        usage_envelopes=[
            make_envelope("users", {}, collected_at)
            for collected_at in (thursday, friday)
        ],
    )
    backlog_df = cross_source.quarantine_backlog(spark, export_dir, monday)
    assert collect_sorted_values(backlog_df.drop("oldest_open_at")) == [
        ("audit", "invalid_gzip_or_json", parse_date("09-26"), 1, 0, 1, 0, 216_000),
        ("usage", "missing_user_id", parse_date("09-24"), 1, 0, 1, 1, 302_460),
        ("webhook", "invalid_signature", parse_date("09-24"), 1, 1, 0, 0, None),
        ("webhook", "invalid_signature", parse_date("09-25"), 2, 0, 2, 1, 259_201),
        ("webhook", "missing_received_at", None, 1, 0, 1, 1, None),
    ]
