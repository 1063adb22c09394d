"""Data quality rules for bronze audit records and canonical audit events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from forgelake.functions.payload import extract_fields
from forgelake.operators.rules import (
    MAX_AHEAD,
    MAX_BEHIND,
    check_row_rules,
    check_unique,
    out_of_range,
)
from forgelake.plans.audit.events import HAS_ACTION, IS_AUDIT, deduplicate_records

# Default maximum failure rate per rule. A threshold of 1 makes the rule report-only.
THRESHOLDS = {
    "unique_event_key": 0.0,
    **dict.fromkeys(("action_present", "json_parse", "payload_conflict"), 1.0),
    **dict.fromkeys(("event_time_range", "repository_id_present"), 1.0),
}
CHECKED_COLUMNS = (
    "event_key",
    "event_at",
    "normalized_at",
    "action_category",
    "repository_id",
)


def quality_results(
    records: DataFrame,
    events: DataFrame,
    max_ahead: timedelta = MAX_AHEAD,
    max_behind: timedelta = MAX_BEHIND,
) -> DataFrame:
    """Return checked and failed counts per rule and scope.

    Many actions have no repository, so ``repository_id_present`` is measured per category rather than overall.
    """
    audit_records = records.filter(IS_AUDIT)
    row_rules = {
        "action_present": f"({HAS_ACTION}) IS NOT TRUE",
        "json_parse": "NOT is_json",
    }
    documents = deduplicate_records(audit_records.filter(HAS_ACTION), "document_id", ())
    time_rule = {
        "event_time_range": out_of_range(
            "event_at", "normalized_at", max_ahead, max_behind
        )
    }
    category = "coalesce(action_category, 'Uncategorized')"
    return (
        check_row_rules(
            extract_fields(
                audit_records.select("action", "raw_payload"), (), valid_as="is_json"
            ),
            row_rules,
        )
        .union(check_row_rules(documents, {"payload_conflict": "conflicting"}))
        .union(check_unique(events, "unique_event_key", "event_key"))
        .union(check_row_rules(events, time_rule))
        .union(
            check_row_rules(
                events,
                {"repository_id_present": "repository_id IS NULL"},
                scope=category,
            )
        )
    )
