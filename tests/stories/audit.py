"""Audit event test data covering a redelivery, an integrity conflict, clock skew and synthetic assistant traffic."""

from __future__ import annotations

import json

from tests.builders import (
    at,
    make_audit_object,
    make_audit_record,
    make_delivery,
    to_epoch_millis,
    parse_date,
)


def _make_event(
    name: str, action: str | None, normalized_time: str = "06-01 10:00", **columns
) -> dict:
    defaults = {
        "actor": "ada",
        "actor_id": 7,
        "repository_id": 1,
        "repository": "o/old",
    }
    category = action and action.partition(".")[0]
    return make_audit_record(
        name,
        normalized_time,
        **{**defaults, "action": action, "action_category": category, **columns},
    )


def _make_response(output_tokens: int, normalized_time: str) -> dict:
    body = (
        f'data: {{"model":"m","output_tokens":{output_tokens}}}\nevent: message_stop\n'
    )
    columns = {
        "record_family": "assistant_usage",
        "assistant_record_type": "response",
        "event_id": "e",
    }
    columns |= {"platform_request_id": "x", "action": None, "truncated": False}
    return make_audit_record(
        "answer", normalized_time, json.dumps({"body": body}), **columns
    )


def _make_action_class(version: int, action: str, governance_class: str | None) -> dict:
    return {
        "classification_version": version,
        "action": action,
        "risk_category": "r",
        "governance_class": governance_class,
    }


_RENAMED_REPO_PAYLOAD = {
    "repository": {"id": 1, "full_name": "o/new"},
    "sender": {"id": 7, "login": "Ada", "type": "User"},
}
_RAW_EVENTS_JSON = json.dumps(
    [{"@timestamp": to_epoch_millis("07-11"), "action": "a"}, {"action": "undated"}]
)

TABLES = {
    "audit_records": [
        _make_event(
            "access", "repo.access", source_object_key="replayed", source_record_index=2
        ),
        _make_event(
            "access",
            "repo.access",
            "06-02 00:00",
            source_object_key="replayed",
            source_record_index=2,
        ),
        _make_event(
            "clone",
            "git.clone",
            payload='{"transport_protocol_name": "ssh"}',
            actor_id=8,
            actor_is_bot=True,
        ),
        _make_event(
            "ahead",
            "api.request",
            event_timestamp=at("06-01 10:01"),
            status_code=200,
            operation_type="access",
        ),
        *(
            _make_event("disputed", "repo.access", payload=payload)
            for payload in ("{}", "[]")
        ),
        _make_event("blank", None, actor=None, actor_id=None),
        _make_response(3, "06-01 10:00"),
        _make_response(5, "06-01 11:00"),
    ],
    "action_classes": [
        _make_action_class(1, "git.clone", None),
        _make_action_class(2, "repo.access", "access"),
    ],
    "webhook_deliveries": [
        make_delivery(
            "a",
            "ping",
            _RENAMED_REPO_PAYLOAD,
            "06-03",
            repository={"id": 2, "full_name": "o/other"},
        )
    ],
    "audit_objects": [
        make_audit_object(f"2026/{day}/file", _RAW_EVENTS_JSON)
        for day in ("07/09", "07/11", "08/22")
    ],
}

JUNE_1 = parse_date("06-01")
JUNE_2 = parse_date("06-02")
NINE = at("06-01 09:00")
TEN = at("06-01 10:00")
EXPECTED = {
    "audit_silver_merge": (
        "event_key, copies, day(normalized_at)",
        [("access", 2, 2), ("ahead", 1, 1), ("clone", 1, 1)],
    ),
    "audit_silver_incremental": (
        "count(*), sum(copies), count_if(integrity_conflict)",
        [(3, 4, 0)],
    ),
    "audit_conflict_merge_stream": (
        "count(*), max(normalized_at), count_if(integrity_conflict)",
        [(5, TEN, 1)],
    ),
    "assistant_exchange_stream": (
        "platform_request_id, status, latency_ms",
        [("x", "response_only", None)],
    ),
    "audit_event_lineage": (
        "count(*), count_if(has_action), count(DISTINCT event_key)",
        [(7, 6, 5)],
    ),
    "audit_horizon_dedup_stream": (
        "count(*), sum(emitted), max(first_normalized_at)",
        [(6, 6, TEN)],
    ),
    "audit_replay_range": (
        "object_key, call_number, records_normalized, records_quarantined",
        [("2026/07/11/file.json.log.gz", 1, 1, 1)],
    ),
    "audit_volume_daily": (
        "*",
        [
            (JUNE_1, "Unspecified", 3, 4, 1),
            (JUNE_1, "access", 1, 4, 1),
            (JUNE_2, "Unspecified", 1, 1, 1),
        ],
    ),
    "audit_top_categories_daily": (
        "day(ingest_day), category, events",
        [
            (1, "Uncategorized", 1),
            (1, "api", 1),
            (1, "git", 1),
            (1, "repo", 1),
            (2, "repo", 1),
        ],
    ),
    "audit_delay_daily": ("*", [(JUNE_1, 3, 60.0, 60.0), (JUNE_2, 1, 900.0, 900.0)]),
    "audit_category_hourly": (
        "*",
        [
            (NINE, None, 3, 0, 1),
            (NINE, "git", 1, 1, 1),
            (NINE, "repo", 4, 1, 1),
            (TEN, "api", 1, 1, 1),
        ],
    ),
    "audit_latency_by_category": (
        "action_category, avg_latency_seconds, median_latency_seconds, max_latency_seconds",
        [
            (None, 4800, 3600, 7200),
            ("api", -60, -60, -60),
            ("git", 3600, 3600, 3600),
            ("repo", 16_200, 3600, 54_000),
        ],
    ),
    "audit_duplicate_documents": (
        "document_id, occurrence_count, integrity_conflict",
        [("access", 2, False), ("answer", 2, True), ("disputed", 2, True)],
    ),
    "audit_source_objects": (
        "source_object_key, distinct_records, passes, if(distinct_records = 1, missing_records, NULL)",
        [("key", 7, 2, None), ("replayed", 1, 2, 2)],
    ),
    "api_request_outcomes": ("*", [(None, None, 200, 1, 1)]),
    "recent_audit_records": (
        "count(*), max_by(action, event_timestamp)",
        [(9, "api.request")],
    ),
    "audit_activity_hourly": (
        "action, events, duplicate_deliveries, integrity_conflicts, bot_events, median_lag_seconds",
        [
            ("api.request", 1, 0, 0, 0, None),
            ("git.clone", 1, 0, 0, 1, 3600),
            ("repo.access", 1, 1, 1, 0, 54_000),
        ],
    ),
    "privileged_changes_daily": (
        "event_day, classification_version, events",
        [(JUNE_1, 2, 1)],
    ),
    "repository_governance_daily": (
        "access_changes, secret_changes, administrative_actors",
        [(1, 0, 1)],
    ),
    "git_activity_daily": (
        "operation, ssh_events, other_events, baseline, volume_ratio",
        [("clone", 1, 0, 0.0, None)],
    ),
    "audit_quality_gates": (
        "count_if(scope = 'all'), sum(checked), sum(failed)",
        [(5, 27, 2)],
    ),
    "assistant_token_usage_hourly": (
        "event_hour, model, response_count, output_tokens, duplicate_deliveries, integrity_conflicts",
        [(NINE, "m", 1, 5, 1, 1)],
    ),
    "audit_webhook_repository_activity": (
        "*",
        [(1, None, 7, 2, 0), (2, "o/other", 0, 0, 1)],
    ),
    "dim_repository": (
        "repository_full_name, first_observed_at, names",
        [("o/new", NINE, 2)],
    ),
    "dim_actor": (
        "actor_id, login, actor_type, is_bot",
        [(7, "Ada", "User", False), (8, "ada", None, True)],
    ),
    "source_freshness": (
        "count(*), count_if(is_fresh), min(silent_seconds) div 86400",
        [(6, 0, 120)],
    ),
}
