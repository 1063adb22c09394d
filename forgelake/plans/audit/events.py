"""Deduplicate bronze audit records, where an event may have many copies, into one canonical row per event."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from forgelake.functions.payload import Field, extract_fields, resolve_fields, names
from forgelake.functions.text import first_matching_label, hash_key, is_in
from forgelake.operators.grouping import earliest_by, latest_by, summarize
from forgelake.operators.joins import filter_by_keys, join_null_safe

IS_AUDIT = "record_family = 'audit'"
HAS_ACTION = "action != ''"
# Identifies and orders the copies of an event; the highest value is the latest copy.
COPY_ORDER = (
    "normalized_at",
    "source_object_key",
    "source_record_index",
    "source_object_version",
)

# Maps audit events table columns to their bronze names, where the two differ.
_COLUMN_ALIASES = {
    "event_key": "document_id",
    "event_at": "event_timestamp",
    "actor_login": "actor",
    "organization_login": "organization",
    "repository_full_name": "repository",
    "subject_user_id": "user_id",
    "subject_user_login": "user_login",
}
CORE_COLUMNS = (
    "event_key",
    "document_id",
    "event_at",
    "action",
    "action_category",
    "action_name",
    "actor_id",
    "actor_login",
    "organization_id",
    "organization_login",
    "repository_id",
    "repository_full_name",
    "subject_user_id",
    "subject_user_login",
    "pull_request_id",
    "workflow_run_id",
    "request_id",
    "source_ip",
    "payload_sha256",
    "raw_payload",
    "source_object_key",
    "schema_version",
    "normalized_at",
)
EVENT_COLUMNS = (
    *CORE_COLUMNS,
    "operation_type",
    "actor_is_bot",
    "business_id",
    "programmatic_access_type",
    "request_method",
    "route",
    "status_code",
    "source_record_index",
    "source_object_version",
)
# Attributes stored per copy in the lineage table, used for event lookups and hourly metrics.
LINEAGE_ATTRIBUTES = (
    "event_timestamp",
    "action",
    "business_id",
    "organization_id",
    "repository_id",
    "pull_request_id",
    "actor_id",
    "actor_is_bot",
    "source_ip",
    "programmatic_access_type",
)

# A complete record with a unique ID is already a canonical event.
IS_COMPLETE = (
    f"({HAS_ACTION}) IS TRUE AND document_id IS NOT NULL AND payload_sha256 IS NOT NULL"
)

_LINEAGE_BASE_COLUMNS = (
    "document_id AS event_key",
    "payload_sha256",
    f"({HAS_ACTION}) IS TRUE AS has_action",
    "source_bucket",
)
_CONFLICTING = "min(payload_sha256) != max(payload_sha256)"
_FIRST_COPY_COLUMNS = (
    "event_at",
    "action",
    "actor_id",
    "repository_id",
    "payload_sha256",
)


def deduplicate_records(
    records: DataFrame, key: str, columns: Sequence[str], count_expr: str = "count(*)"
) -> DataFrame:
    """Return ``columns`` from the latest record per ``key``, with a ``copies`` count and a ``conflicting`` flag.

    Uses a single partial aggregation, so a key with millions of duplicates shuffles only one row per task.
    """
    columns = [column for column in columns if column != key]
    groups = summarize(
        records,
        [key],
        latest=f"max(struct({', '.join(dict.fromkeys([*COPY_ORDER, *columns]))}))",
        copies=count_expr,
        conflicting=_CONFLICTING,
    )
    return groups.selectExpr(
        key, *(f"latest.{column}" for column in columns), "copies", "conflicting"
    )


def add_event_aliases(records: DataFrame) -> DataFrame:
    """Add the events table's aliases for bronze columns."""
    return records.selectExpr(
        "*",
        *(
            f"{bronze_column} AS {alias}"
            for alias, bronze_column in _COLUMN_ALIASES.items()
        ),
    )


def get_canonical_events(
    records: DataFrame, columns: Sequence[Field | str], actions: Sequence[str] = ()
) -> DataFrame:
    """Return the requested columns and payload fields for each event with an action and no payload conflict."""
    action_filter = is_in("action", actions) if actions else "true"
    copies = records.filter(f"{IS_AUDIT} AND {HAS_ACTION}").selectExpr(
        "*", f"if({action_filter}, raw_payload, NULL) AS _own"
    )
    parsed = add_event_aliases(extract_fields(copies, resolve_fields(columns), "_own"))
    events = deduplicate_records(
        parsed, "event_key", list(dict.fromkeys([*names(columns), "action"]))
    )
    return events.filter(f"NOT conflicting AND {action_filter}").selectExpr(
        *names(columns)
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each audit document, regardless of payload conflicts."""
    return latest_by(records.filter(IS_AUDIT), ["document_id"], COPY_ORDER)


def build_event_lineage(records: DataFrame, *attributes: str) -> DataFrame:
    """Build audit event lineage: one row per copy, with its bronze row count in ``bronze_rows``."""
    return summarize(
        records.filter(IS_AUDIT),
        [*_LINEAGE_BASE_COLUMNS, *COPY_ORDER, *attributes],
        bronze_rows="count(*)",
    )


def observed_copies_from_unique(
    unique_records: DataFrame, *attributes: str
) -> DataFrame:
    """Build :func:`build_event_lineage` rows for audit records with unique IDs, which need no aggregation."""
    return unique_records.selectExpr(
        *_LINEAGE_BASE_COLUMNS, *COPY_ORDER, *attributes, "1L AS bronze_rows"
    )


def union_with_stored(
    rows: DataFrame, stored: DataFrame, batch_lineage: DataFrame
) -> DataFrame:
    """Union a batch's rows with the ``stored`` rows for its events, excluding copies already in the batch."""
    stored_only = join_null_safe(stored, batch_lineage, COPY_ORDER, "left_anti")
    return rows.unionByName(stored_only, allowMissingColumns=True).selectExpr(
        *rows.columns
    )


def count_copies_per_event(lineage: DataFrame) -> DataFrame:
    """Count bronze rows and flag payload conflicts per event, using only lineage rows that have an action."""
    return summarize(
        lineage.filter("has_action"),
        ["event_key"],
        copies="sum(bronze_rows)",
        conflicting=_CONFLICTING,
    )


def event_versions(records: DataFrame) -> DataFrame:
    """Return the candidates for each event's canonical row, in the events table schema."""
    return add_event_aliases(records.filter(f"{IS_AUDIT} AND {HAS_ACTION}")).select(
        *EVENT_COLUMNS
    )


def resolve_canonical_events(versions: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return the latest version of each event with its copy count, excluding events with conflicting payloads."""
    non_conflicting = copy_counts.filter("NOT conflicting").withColumnRenamed(
        "conflicting", "integrity_conflict"
    )
    return latest_by(versions, ["event_key"], COPY_ORDER).join(
        non_conflicting, "event_key"
    )


def append_and_flag_conflicts(
    stored: DataFrame,
    versions: DataFrame,
    batch_lineage: DataFrame,
    copy_counts: DataFrame,
) -> DataFrame:
    """Append new, non-conflicting events to the unchanged ``stored`` ones, with overall counts and conflict flags."""
    new_versions = versions.join(stored, "event_key", "left_anti")
    events = (
        resolve_canonical_events(new_versions, count_copies_per_event(batch_lineage))
        .select(versions.columns)
        .union(stored.select(versions.columns))
    )
    return events.join(
        copy_counts.withColumnRenamed("conflicting", "integrity_conflict"), "event_key"
    )


def merge_counts(lineage: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return one row of merge metrics for a batch's lineage rows and their events."""
    return summarize(
        lineage.select("bronze_rows", "has_action").unionByName(
            copy_counts.select("conflicting"), allowMissingColumns=True
        ),
        [],
        source_rows="nvl(sum(bronze_rows), 0)",
        rows_without_action="nvl(sum(bronze_rows) FILTER (WHERE NOT has_action), 0)",
        canonical_events="count_if(NOT conflicting)",
        conflicting_events="count_if(conflicting)",
    )


def quarantine_entries(lineage: DataFrame, canonical_events: DataFrame) -> DataFrame:
    """Return quarantine entries for lineage rows with a missing action or a conflicting payload.

    Payloads are compared with the canonical event if there is one, otherwise with each other.
    """
    reasons = {
        "missing_action": "NOT has_action",
        "conflicting_canonical_payload": "payload_sha256 != kept_sha256",
        "conflicting_payload_hash": "conflicting AND kept_sha256 IS NULL",
    }
    joined = lineage.join(
        count_copies_per_event(lineage).filter("conflicting"), "event_key", "left"
    ).join(
        canonical_events.selectExpr("event_key", "payload_sha256 AS kept_sha256"),
        "event_key",
        "left",
    )
    return joined.selectExpr(
        f"{hash_key(*COPY_ORDER)} AS quarantine_id",
        f"{first_matching_label(reasons)} AS reason",
        "event_key",
        "payload_sha256",
        "source_bucket",
        *COPY_ORDER,
    ).filter("reason IS NOT NULL")


def to_deduplication_input(records: DataFrame) -> DataFrame:
    """Project audit records to the input schema of :func:`keep_first_copies`."""
    return add_event_aliases(records.filter(IS_AUDIT)).selectExpr(
        "event_key", *_FIRST_COPY_COLUMNS, *COPY_ORDER, "false AS integrity_conflict"
    )


def keep_first_copies(rows: DataFrame) -> DataFrame:
    """Keep each event's earliest copy, flagging a conflict if any row is already flagged or payloads differ.

    The aggregation is associative, commutative and idempotent, so a stream can merge batches incrementally,
    in any order and with replays.
    """
    sort_keys = [
        *COPY_ORDER[:-1],
        "source_object_version IS NULL AS unversioned",
        "source_object_version",
    ]
    deduplicated = summarize(
        rows,
        ["event_key"],
        kept=f"min(struct({', '.join([*sort_keys, *_FIRST_COPY_COLUMNS])}))",
        integrity_conflict=f"bool_or(integrity_conflict) OR {_CONFLICTING}",
    )
    return deduplicated.selectExpr(
        "event_key",
        *(f"kept.{name}" for name in _FIRST_COPY_COLUMNS + COPY_ORDER),
        "integrity_conflict",
    )


def deduplicate_batch(records: DataFrame) -> DataFrame:
    """Return the earliest record for each document, regardless of record family."""
    return earliest_by(records, ["document_id"], COPY_ORDER)


def exclude_seen_within(
    records: DataFrame, seen: DataFrame, dedup_window: timedelta
) -> DataFrame:
    """Drop records whose document has a ``seen`` copy normalized within ``dedup_window`` before or after them."""
    gap_micros = "abs(unix_micros(l.normalized_at) - unix_micros(r.normalized_at))"
    is_within_window = f"{gap_micros} <= {dedup_window // timedelta(microseconds=1)}"
    return join_null_safe(
        records,
        filter_by_keys(seen, records, ["document_id"]),
        ["document_id"],
        "left_anti",
        is_within_window,
    )
