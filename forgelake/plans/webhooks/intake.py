"""Convert the receiver's HTTP requests into bronze rows. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.payload import (
    bigint,
    extract_fields,
    is_single_json_object,
    nest_fields,
    verbatim,
)
from forgelake.functions.text import first_matching_label, is_not_in
from forgelake.functions.times import time_partition_columns, from_epoch_millis

JSON = "application/json"
FORM = "application/x-www-form-urlencoded"
FORM_PREFIX = "payload="

_FIELDS = (
    verbatim("action"),
    *nest_fields(
        "repository",
        bigint("repository_id", "id"),
        *(
            verbatim(f"repository_{key}", key)
            for key in ("name", "full_name", "html_url")
        ),
    ),
    *nest_fields(
        "sender",
        bigint("sender_id", "id"),
        verbatim("sender_login", "login"),
        verbatim("sender_type", "type"),
    ),
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Decode each request's payload and add a rejection ``reason``, which is null for valid requests."""
    form_value = f"substr(body, {len(FORM_PREFIX) + 1})"
    # The JVM's URL decoder accepts signed escapes and replaces malformed UTF-8; both are rejected here.
    has_invalid_encoding = (
        f"raw_payload IS NULL OR {form_value} RLIKE '%(?![0-9A-Fa-f]{{2}})' "
        rf"OR regexp_count(raw_payload, '\uFFFD') > regexp_count({form_value}, '(?i)%EF%BF%BD|\uFFFD')"
    )
    rules = {
        "unsupported_media_type": is_not_in("media_type", (JSON, FORM)),
        "missing_body": "body IS NULL",
        "invalid_form_encoding": f"media_type = '{FORM}' AND ({has_invalid_encoding})",
        "payload_is_not_an_object": f"NOT (is_json AND {is_single_json_object('raw_payload')})",
    }
    decoded = requests.selectExpr(
        "*", "lower(trim(substring_index(content_type, ';', 1))) AS media_type"
    ).selectExpr(
        "*",
        f"CASE media_type WHEN '{JSON}' THEN body WHEN '{FORM}' THEN try_url_decode({form_value}) END raw_payload",
    )
    return extract_fields(decoded, _FIELDS, valid_as="is_json").selectExpr(
        "*", f"{first_matching_label(rules)} AS reason"
    )


def accepted_deliveries(validated_requests: DataFrame) -> DataFrame:
    """Return accepted requests as bronze rows with arrival date partition columns. Duplicates are retained."""
    return validated_requests.filter("reason IS NULL").selectExpr(
        "coalesce(delivery_header, '') AS id",
        "request_id",
        "request_time_epoch_ms AS received_at_epoch_ms",
        "coalesce(event_header, '') AS event_type",
        "coalesce(action, '') AS action",
        _struct_or_null("repository", "id", "name", "full_name", "html_url"),
        _struct_or_null("sender", "id", "login", "type"),
        "raw_payload",
        *_arrival_partition_columns(),
    )


def rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return rejected requests unmodified, with their rejection reason, so they can be fixed and replayed."""
    return validated_requests.filter("reason IS NOT NULL").selectExpr(
        "request_id",
        "request_time_epoch_ms",
        "content_type",
        "delivery_header",
        "event_header",
        "body",
        "reason",
        *_arrival_partition_columns(),
    )


def _arrival_partition_columns() -> list[str]:
    return time_partition_columns(
        from_epoch_millis("request_time_epoch_ms"), "year", "month", "day"
    )


def _struct_or_null(name: str, *keys: str) -> str:
    any_non_null = " OR ".join(f"{name}_{key} IS NOT NULL" for key in keys)
    return f"if({any_non_null}, struct({', '.join(f'{name}_{key} AS {key}' for key in keys)}), NULL) AS {name}"
