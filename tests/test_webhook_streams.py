"""Tests for streaming request ingestion, hourly activity aggregation and the gold refresh pipeline."""

from __future__ import annotations

import json
from urllib.parse import quote_plus

import pytest

from forgelake.days import DayRange
from forgelake.operators.rules import QualityGateError
from forgelake.sources.bronze import WEBHOOK_REQUESTS, WEBHOOKS
from forgelake.streaming import webhooks as streams
from tests.builders import (
    at,
    crash_before_publishing,
    make_delivery,
    write_bronze_file,
    to_epoch_millis,
    parse_date,
    push,
)
from tests.comparing import collect_sorted_values

BRONZE_TABLE = "webhook_deliveries"
FORM_CONTENT_TYPE = "application/x-www-form-urlencoded"


def make_request(
    request_id: int,
    body: str | None,
    content_type: str | None = "application/json",
    day: str = "06-01",
) -> dict:
    return {
        "request_id": request_id,
        "request_time_epoch_ms": to_epoch_millis(day),
        "content_type": content_type,
        "body": body,
    }


def test_routes_each_request_to_bronze_or_errors_exactly_once(spark, tmp_path):
    def ingest(*requests: dict) -> None:
        write_bronze_file(tmp_path / "requests", "webhook_requests", *requests)
        stream = WEBHOOK_REQUESTS.stream(spark, tmp_path / "requests")
        streams.ingest_requests(
            stream, tmp_path / "bronze", tmp_path / "errors", tmp_path / "progress"
        )

    # Synthetic requests, deliberately malformed.
    payload = json.dumps(
        {"action": "opened", "sender": {"id": "7", "login": " zoë+1 "}},
        ensure_ascii=False,
    )
    ingest(
        make_request(1, payload, " Application/JSON; charset=utf-8"),
        make_request(2, "{}", "text/plain"),
        make_request(3, None),
    )
    ingest(
        make_request(4, f"payload={quote_plus(payload)}", FORM_CONTENT_TYPE, "06-02"),
        make_request(5, 'payload={"a":"%-1"}', FORM_CONTENT_TYPE),
        make_request(6, 'payload={"a":"%FF"}', FORM_CONTENT_TYPE),
        make_request(7, "[{}]"),
        make_request(8, "{}{}"),
        make_request(9, '{"a":'),
        make_request(10, "{}", None),
    )

    bronze_df = WEBHOOKS.read(spark, tmp_path / "bronze")
    assert collect_sorted_values(
        bronze_df,
        "request_id",
        "id",
        "action",
        "sender.id AS who",
        "repository",
        "raw_payload",
        "day",
    ) == [
        (1, "", "opened", 7, None, payload, "01"),
        (4, "", "opened", 7, None, payload, "02"),
    ]
    second_day_df = WEBHOOKS.read(
        spark, tmp_path / "bronze", DayRange(parse_date("06-02"), parse_date("06-09"))
    )
    assert collect_sorted_values(second_day_df, "sender.login") == [" zoë+1 "]
    assert dict(
        collect_sorted_values(
            spark.read.parquet(str(tmp_path / "errors")), "request_id", "reason"
        )
    ) == {
        **dict.fromkeys((2, 10), "unsupported_media_type"),
        3: "missing_body",
        **dict.fromkeys((5, 6), "invalid_form_encoding"),
        **dict.fromkeys((7, 8, 9), "payload_is_not_an_object"),
    }


def test_hourly_activity_is_exact_after_late_data_and_crash_recovery(
    spark, warehouse, tmp_path
):
    def update_hourly_activity() -> None:
        streams.track_hourly_activity(
            WEBHOOKS.stream(spark, tmp_path / "bronze"),
            warehouse,
            tmp_path / "progress",
        )

    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        make_delivery("a", "ping", '"é"'),
        make_delivery("z", "ping", None, "06-01 11:00"),
    )
    update_hourly_activity()
    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        make_delivery("a", "ping", "{}", "06-01 10:59", month="09"),
        make_delivery(None, "ping", ""),
    )
    with crash_before_publishing("event_activity_hourly"):
        update_hourly_activity()
    update_hourly_activity()
    metric_columns = (
        "deliveries",
        "faulty_deliveries",
        "distinct_deliveries",
        "avg_payload_bytes",
        "max_payload_bytes",
    )
    assert collect_sorted_values(
        warehouse.read("event_activity_hourly"), "received_hour", *metric_columns
    ) == [
        (at("06-01 10:00"), 3, 1, 1, 2.0, 4),
        (at("06-01 11:00"), 1, 1, 1, None, None),
    ]


def test_pipeline_refreshes_only_changed_days_and_stops_on_quality_gate_failure(
    spark, warehouse, tmp_path
):
    def run_pipeline() -> None:
        streams.load_and_refresh_gold(
            WEBHOOKS.stream(spark, tmp_path / "bronze"),
            warehouse,
            tmp_path / "progress",
        )

    def collect_gold_rows() -> list:
        return collect_sorted_values(
            warehouse.read("family_activity_daily"),
            "event_day",
            "deliveries",
            "repositories",
        )

    events_table = warehouse.table("events")
    gold_table = warehouse.table("family_activity_daily")
    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        push("moves"),
        push("stays", received="06-02"),
    )
    run_pipeline()
    (unchanged_segment,) = gold_table.version().segments_of([parse_date("06-02")])

    valid_segments = set(events_table.version().segments)
    events_table.append(events_table.read().filter("delivery_id = 'stays'"))
    duplicate_segments = set(events_table.version().segments) - valid_segments
    write_bronze_file(
        tmp_path / "bronze",
        BRONZE_TABLE,
        push("moves", received="07-01"),
        push("new", received="07-01"),
    )
    with pytest.raises(QualityGateError):
        run_pipeline()
    assert collect_gold_rows() == [
        (parse_date("06-01"), 1, 1),
        (parse_date("06-02"), 1, 1),
    ]

    events_table.publish(events_table.version(), dropped=duplicate_segments)
    run_pipeline()
    assert collect_gold_rows() == [
        (parse_date("06-02"), 1, 1),
        (parse_date("07-01"), 2, 1),
    ]
    assert collect_sorted_values(
        warehouse.read("repository_activity_daily"), "day(event_day)", "pushes"
    ) == [(1, 2), (2, 1)]
    assert unchanged_segment in gold_table.version().segments
    assert collect_sorted_values(warehouse.read("push_events"), "delivery_id") == [
        "moves",
        "new",
        "stays",
    ]
