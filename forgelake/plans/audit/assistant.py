"""Transformations for assistant requests and responses in the audit stream.

Bodies contain prompts and generated text. These plans extract only model names, sizes and counters from
them, and do so before any shuffle, so the bodies are never shuffled or included in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.payload import (
    bigint,
    extract_fields,
    list_length,
    string_only,
    text,
)
from forgelake.functions.text import first_matching_label
from forgelake.operators.grouping import summarize
from forgelake.plans.audit.events import deduplicate_records

IS_ASSISTANT = "record_family = 'assistant_usage'"
TOKEN_COUNTERS = (
    "input_tokens",
    "output_tokens",
    "cache_creation_input_tokens",
    "cache_read_input_tokens",
    "thinking_tokens",
)

# Patterns for the model name, token counters and terminating line of a response's event stream.
_MODEL_PATTERN = r'"model"\s*:\s*"([^"]+)"'
_COUNTER_PATTERN = r'"{name}"\s*:\s*(\d+)'
_FINAL_LINE = "event: message_stop"

_SIDES = ("request", "response")


def assistant_record_metadata(records: DataFrame) -> DataFrame:
    """Return the model, sizes and token counters for every request and response row."""
    return _extract_usage_metrics(records).selectExpr(
        "document_id",
        "event_id",
        "platform_request_id",
        "event_timestamp",
        "assistant_record_type",
        "user_id",
        "enterprise_id",
        "endpoint",
        "truncated",
        "model",
        "requested_max_tokens",
        "request_message_count",
        "request_tool_count",
        *TOKEN_COUNTERS,
        "usage_complete",
    )


def assistant_token_usage_hourly(records: DataFrame) -> DataFrame:
    """Sum token usage of complete responses by hour, endpoint and model, using the latest record per response."""
    responses = _extract_usage_metrics(
        records.filter("assistant_record_type = 'response' AND event_id IS NOT NULL")
    )
    columns = [
        "event_timestamp",
        "endpoint",
        "model",
        "user_id",
        "usage_complete",
        *TOKEN_COUNTERS,
    ]
    return summarize(
        deduplicate_records(responses, "event_id", columns).filter("usage_complete"),
        ["date_trunc('hour', event_timestamp) AS event_hour", "endpoint", "model"],
        response_count="count(*)",
        distinct_users="count(DISTINCT user_id)",
        **{counter: f"sum({counter})" for counter in TOKEN_COUNTERS},
        duplicate_deliveries="sum(copies - 1)",
        integrity_conflicts="count_if(conflicting)",
    )


def as_exchanges(records: DataFrame) -> DataFrame:
    """Convert each request or response row into a partial exchange for :func:`pair_sides` to merge."""
    side_struct = "struct(event_timestamp, event_id IS NULL AS unnamed, event_id, payload_sha256, user_id, endpoint)"
    pairable = records.filter(
        f"{IS_ASSISTANT} AND platform_request_id IS NOT NULL AND assistant_record_type IN {_SIDES}"
    )
    return pairable.selectExpr(
        "platform_request_id",
        *(
            f"if(assistant_record_type = '{side}', {side_struct}, NULL) AS {side}"
            for side in _SIDES
        ),
        "event_timestamp AS first_seen_at",
    )


def pair_sides(exchanges: DataFrame) -> DataFrame:
    """Keep the earliest request and response per request id, regardless of input order or duplicates."""
    agg_exprs = {column: f"min({column})" for column in (*_SIDES, "first_seen_at")}
    return summarize(exchanges, ["platform_request_id"], **agg_exprs)


def exchange_latencies(exchanges: DataFrame) -> DataFrame:
    """Return the pairing status, user and response latency of each exchange."""
    status = first_matching_label(
        {"request_only": "response IS NULL", "response_only": "request IS NULL"},
        "paired",
    )
    return exchanges.selectExpr(
        "platform_request_id",
        f"{status} AS status",
        "request.event_id AS request_event_id",
        "request.event_timestamp AS requested_at",
        "response.event_id AS response_event_id",
        "response.event_timestamp AS responded_at",
        "coalesce(request, response).user_id AS user_id",
        "coalesce(request, response).endpoint AS endpoint",
        "(unix_micros(response.event_timestamp) - unix_micros(request.event_timestamp)) div 1000 AS latency_ms",
    )


def _extract_usage_metrics(records: DataFrame) -> DataFrame:
    bodies = extract_fields(
        records.filter(IS_ASSISTANT), [string_only("body")]
    ).selectExpr(
        "*",
        *(
            f"if(assistant_record_type = '{side}', body, NULL) AS {side}"
            for side in _SIDES
        ),
    )
    request_fields = (
        text("asked", "model"),
        bigint("requested_max_tokens", "max_tokens"),
        list_length("request_message_count", "messages"),
        list_length("request_tool_count", "tools"),
    )
    padded_body = r"concat('\n', response, '\n')"
    has_stop_event = rf"contains({padded_body}, '\n{_FINAL_LINE}\n') OR contains({padded_body}, '\n{_FINAL_LINE}\r\n')"

    def build_counter_expr(counter: str) -> str:
        """Build SQL for the counter's last value, which is the total because stream counters are cumulative."""
        matches = (
            f"regexp_extract_all(response, r'{_COUNTER_PATTERN.format(name=counter)}')"
        )
        return f"try_cast(try_element_at({matches}, -1) AS bigint) AS {counter}"

    return extract_fields(bodies, request_fields, source="request").selectExpr(
        "*",
        f"coalesce(asked, nullif(regexp_extract(response, r'{_MODEL_PATTERN}'), '')) AS model",
        *map(build_counter_expr, TOKEN_COUNTERS),
        f"(NOT truncated AND ({has_stop_event})) IS TRUE AS usage_complete",
    )
