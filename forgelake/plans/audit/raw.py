"""Read raw audit events directly from gzip JSON Lines files, before normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.payload import (
    FieldType,
    bigint,
    boolean,
    extract_fields,
    resolve_fields,
    integer,
    is_single_json_object,
    names,
    string_only,
    verbatim,
)
from forgelake.functions.times import from_epoch_millis
from forgelake.operators.grouping import latest_by, summarize
from forgelake.plans.audit.normalize import current_objects
from forgelake.sources.archives import MAX_UNZIPPED_BYTES, gzip_lines

_integer_number = FieldType(
    "bigint",
    lambda value: f"if(schema_of_variant({value}) = 'BIGINT', bigint({value}), NULL)",
    "variant",
)

# Schema of a raw audit line.
_FIELDS = (
    _integer_number("event_timestamp", "@timestamp"),
    string_only("document_id", "_document_id"),
    verbatim("action"),
    string_only("actor"),
    bigint("actor_id"),
    verbatim("actor_ip"),
    boolean("actor_is_bot"),
    verbatim("business"),
    bigint("business_id"),
    bigint("created_at"),
    verbatim("operation_type"),
    verbatim("org"),
    bigint("org_id"),
    string_only("repo"),
    bigint("repo_id"),
    string_only("repository"),
    bigint("repository_id"),
    string_only("user"),
    bigint("user_id"),
    *map(
        verbatim,
        (
            "request_id",
            "user_agent",
            "programmatic_access_type",
            "request_method",
            "route",
        ),
    ),
    integer("status_code"),
    verbatim("url_path"),
    bigint("pull_request_id"),
    bigint("workflow_run_id"),
)
_RECENCY_ORDER = ("event_timestamp", "object_key", "line_number")


def raw_events(
    notices: DataFrame, *columns: str, max_bytes: int | None = None
) -> DataFrame:
    """Parse each file's current version into ``columns`` (default: all), skipping lines that aren't one JSON object."""
    fields = resolve_fields(columns, _FIELDS) or _FIELDS
    lines = gzip_lines(
        current_objects(notices).select("object_key", "content"), max_bytes
    )
    events = extract_fields(
        lines.filter(is_single_json_object("line")), fields, source="line"
    )
    return events.select(*names(fields), "object_key", "line_number")


def raw_audit_action_counts(notices: DataFrame) -> DataFrame:
    """Count events and distinct actors per action, deduplicated by ID, in files within the normalization size limit."""
    events = raw_events(
        notices,
        "document_id",
        "event_timestamp",
        "action",
        "actor",
        max_bytes=MAX_UNZIPPED_BYTES,
    )
    return summarize(
        latest_by(events.filter("document_id != ''"), ["document_id"], _RECENCY_ORDER),
        ["action"],
        event_count="count(*)",
        distinct_actors="count(DISTINCT actor)",
    )


def recent_raw_audit_events(notices: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest raw events from files of any size, as a quick liveness check on the stream."""
    events = raw_events(
        notices,
        "event_timestamp",
        "action",
        "actor",
        "org",
        "repository",
        "repo",
        "operation_type",
    )
    latest_events = events.orderBy(*_RECENCY_ORDER, ascending=False).limit(count)
    return latest_events.selectExpr(
        f"{from_epoch_millis('event_timestamp')} AS event_time",
        "action",
        "actor",
        "org AS organization",
        "coalesce(repository, repo) AS repository",
        "operation_type",
        "object_key",
        "line_number",
    )
