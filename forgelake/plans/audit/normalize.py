"""Normalize gzip audit objects into typed bronze records and quarantine entries.

Audit events are polymorphic, and a field may have any JSON type. A value that can't be cast to its column type
becomes null. Only a missing or invalid timestamp rejects the record, and other records in the object are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forgelake.functions.payload import (
    FieldType,
    JsonValue,
    boolean,
    extract_fields,
    json_text,
    variant,
)
from forgelake.functions.text import first_matching_label
from forgelake.functions.times import time_partition_columns, from_iso_or_epoch
from forgelake.operators.grouping import latest_by, summarize
from forgelake.sources.archives import MAX_UNZIPPED_BYTES, audit_values
from forgelake.sources.audit_files import AUDIT_SUFFIX, MAX_STORED_BYTES
from forgelake.sources.schemas import AUDIT_RECORDS

SCHEMA_VERSION = 1
MAX_RECORD_BYTES = 1_000_000
LINEAGE = (
    "source_bucket",
    "source_object_key",
    "source_object_version",
    "source_record_index",
)
IS_AUDIT_OBJECT = f"endswith(object_key, '{AUDIT_SUFFIX}')"


def _as_text(value: JsonValue) -> str:
    """Build SQL that keeps strings, converts numbers and booleans to strings, and maps arrays and objects to null."""
    is_boolean_text = f"{value} IN ('true', 'false')"
    is_boolean_or_nested = f"({is_boolean_text} OR left({value}, 1) IN ('[', '{{')) AND NOT {value.has_type('STRING')}"
    return f"if({is_boolean_or_nested}, if({is_boolean_text}, initcap({value}), NULL), {value})"


def _as_bigint(value: JsonValue) -> str:
    """Build a SQL cast to bigint. Fractional numbers are truncated, but strings must contain an integer."""
    is_number = f"{value} IS NOT NULL AND NOT {value.has_type('STRING')}"
    truncated = f"try_cast(try_cast({value} AS double) AS bigint)"
    return f"coalesce(try_cast({value} AS bigint), if({is_number}, {truncated}, NULL))"


def _as_time_text(value: JsonValue) -> str:
    return rf"if({value} IN ('true', 'false') AND {value.has_type('BOOLEAN')}, NULL, btrim({value}, ' \t\r\n'))"


_text = FieldType("string", _as_text)
_non_empty_text = FieldType(
    "string", lambda value: f"if({value} != '', {_as_text(value)}, NULL)"
)
_bigint = FieldType("bigint", _as_bigint)
_int = FieldType("int", lambda value: f"try_cast({_as_bigint(value)} AS int)")
_time_text = FieldType("string", _as_time_text)

# Columns extracted directly from the event payload, with their JSON keys where the names differ.
_FIELDS = (
    *map(
        _text,
        ("action", "operation_type", "actor", "business", "request_id", "user_agent"),
    ),
    *map(_text, ("programmatic_access_type", "request_method", "route", "url_path")),
    *map(_text, ("event_id", "platform_request_id", "endpoint")),
    *map(
        _bigint,
        (
            "actor_id",
            "business_id",
            "user_id",
            "pull_request_id",
            "workflow_run_id",
            "enterprise_id",
        ),
    ),
    boolean("actor_is_bot"),
    _int("status_code"),
    _text("user_login", "user"),
    _text("source_ip", "actor_ip"),
    _text.first_present("organization", "org", "organization"),
    _bigint.first_present("organization_id", "org_id", "organization_id"),
    _bigint.first_present("repository_id", "repository_id", "repo_id"),
    _time_text.first_present("given_time", "@timestamp", "created_at"),
    json_text("given_repository", "repository"),
    _non_empty_text(
        "repository", "repository.full_name", "repository.name", "repository", "repo"
    ),
    _non_empty_text("given_id", "_document_id", "event_id"),
    _text("given_type", "type"),
    boolean("given_truncated", "truncated"),
    variant("body"),
)


def distinct_objects(notices: DataFrame) -> DataFrame:
    """Deduplicate notifications to one row per audit object version."""
    return notices.filter(IS_AUDIT_OBJECT).dropDuplicates(["object_key", "version_id"])


def current_objects(notices: DataFrame) -> DataFrame:
    """Return the latest version of each audit object by arrival time."""
    return latest_by(
        notices.filter(IS_AUDIT_OBJECT), ["object_key"], ["arrived_at", "version_id"]
    )


def extract_records(
    objects: DataFrame,
    carry: Sequence[str] = (),
    max_stored_bytes: int = MAX_STORED_BYTES,
    max_unzipped_bytes: int = MAX_UNZIPPED_BYTES,
) -> DataFrame:
    """Return one row per object and one per JSON value in it, with lineage. Oversized objects are not decompressed."""
    source_objects = objects.selectExpr(
        *carry,
        "bucket AS source_bucket",
        "object_key AS source_object_key",
        "version_id AS source_object_version",
        f"size_bytes > {max_stored_bytes} AS oversized",
        f"if(size_bytes > {max_stored_bytes}, NULL, content) AS content",
    )
    return audit_values(source_objects, max_unzipped_bytes)


def normalize(
    objects: DataFrame,
    normalized_at: datetime,
    carry: Sequence[str] = (),
    max_stored_bytes: int = MAX_STORED_BYTES,
    max_unzipped_bytes: int = MAX_UNZIPPED_BYTES,
) -> DataFrame:
    """Decompress and parse all objects, returning one row per object and one per record.

    Object rows have a null ``source_record_index``. ``reason`` says why an object or record was rejected.
    Use :func:`valid_records`, :func:`quarantine_entries` and :func:`outcome_counts` on the result.
    """
    raw_records = extract_records(objects, carry, max_stored_bytes, max_unzipped_bytes)
    columns = StructType.fromDDL(AUDIT_RECORDS).names
    # Small payloads can skip the size check: a value appears in at most three columns and escaping at most doubles it.
    record_bytes = f"octet_length(to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false')))"
    rejection_rules = {
        "record_is_not_an_object": "NOT startswith(raw_payload, '{')",
        "missing_event_timestamp": "given_time IS NULL",
        "invalid_event_timestamp": "event_timestamp IS NULL",
        "normalized_record_too_large": (
            f"octet_length(raw_payload) > {MAX_RECORD_BYTES // 8} AND {record_bytes} > {MAX_RECORD_BYTES}"
        ),
    }
    return _parse_fields(
        raw_records.withColumn("normalized_at", lit(normalized_at))
    ).selectExpr(
        *carry,
        *columns,
        "CASE WHEN oversized THEN 'compressed_object_too_large' WHEN record_index IS NULL THEN object_fault "
        f"ELSE {first_matching_label(rejection_rules)} END AS reason",
    )


def valid_records(outcomes: DataFrame) -> DataFrame:
    """Return the valid bronze records from the output of :func:`normalize`."""
    valid = outcomes.filter("source_record_index IS NOT NULL AND reason IS NULL")
    return valid.selectExpr(*StructType.fromDDL(AUDIT_RECORDS).names)


def quarantine_entries(outcomes: DataFrame) -> DataFrame:
    """Return the source location and reason for each rejected object or record, without its payload."""
    return outcomes.filter("reason IS NOT NULL").selectExpr(
        *LINEAGE,
        "arrived_at",
        "normalized_at AS quarantined_at",
        "year",
        "month",
        "day",
        "reason",
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Count objects and records by outcome per hour of ``arrived_at``. Every record is normalized or quarantined."""
    is_object = "source_record_index IS NULL"
    is_record = "source_record_index IS NOT NULL"
    return summarize(
        outcomes,
        ["date_trunc('hour', arrived_at) AS arrival_hour"],
        objects_processed=f"count_if({is_object})",
        objects_quarantined=f"count_if({is_object} AND reason IS NOT NULL)",
        source_records=f"count_if({is_record})",
        records_normalized=f"count_if({is_record} AND reason IS NULL)",
        records_quarantined=f"count_if({is_record} AND reason IS NOT NULL)",
        assistant_records="count_if(record_family = 'assistant_usage' AND reason IS NULL)",
    )


def _parse_fields(raw_records: DataFrame) -> DataFrame:
    is_assistant = "given_type IN ('request', 'response') AND event_id != '' AND endpoint != '' AND body IS NOT NULL"
    return extract_fields(raw_records, _FIELDS).selectExpr(
        "*",
        "sha2(raw_payload, 256) AS payload_sha256",
        "coalesce(given_id, payload_sha256) AS document_id",
        f"timestamp_millis(unix_millis({from_iso_or_epoch('given_time')})) AS event_timestamp",
        "if(action != '', substring_index(action, '.', 1), NULL) AS action_category",
        "if(contains(action, '.'), substr(action, instr(action, '.') + 1), NULL) AS action_name",
        f"if({is_assistant}, 'assistant_usage', 'audit') AS record_family",
        f"if({is_assistant}, given_type, NULL) AS assistant_record_type",
        f"if({is_assistant}, coalesce(given_truncated, false), NULL) AS truncated",
        "record_index AS source_record_index",
        f"{SCHEMA_VERSION} AS schema_version",
        *time_partition_columns("normalized_at", "year", "month", "day", "hour"),
    )
