"""Row count reconciliation and data quality checks for the canonical webhook tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from forgelake.functions.payload import extract_fields
from forgelake.functions.text import is_not_in
from forgelake.functions.times import PARTITION_DATE
from forgelake.operators.grouping import summarize
from forgelake.operators.rules import (
    MAX_AHEAD,
    MAX_BEHIND,
    check_referential_integrity,
    check_row_rules,
    check_unique,
    out_of_range,
)
from forgelake.plans.webhooks.batch import BATCH_CONFLICT
from forgelake.plans.webhooks.deliveries import validate
from forgelake.plans.webhooks.families import EVENT_FAMILIES, OTHER_FAMILY

# Default maximum failure rate per rule. A threshold of 1 makes the rule report-only.
THRESHOLDS = {
    **dict.fromkeys(
        ("required_fields", "unique_delivery_id", "allowed_family", "family_reference"),
        0.0,
    ),
    **dict.fromkeys(
        ("json_parse", "signature", "event_time_range", "repository_id_present"), 1.0
    ),
}
CHECKED_COLUMNS = ("event_family", "signature_valid", "repository_id")


def quality_results(
    bronze: DataFrame,
    events: DataFrame,
    family_rows: DataFrame,
    max_ahead: timedelta = MAX_AHEAD,
    max_behind: timedelta = MAX_BEHIND,
) -> DataFrame:
    """Count checked and failed rows per rule and scope. ``family_rows`` holds the ids from all family tables."""
    event_rules = {
        "required_fields": "delivery_id IS NULL OR event_type IS NULL OR received_at IS NULL",
        "allowed_family": is_not_in("event_family", [*EVENT_FAMILIES, OTHER_FAMILY]),
        "signature": "signature_valid IS NOT TRUE",
        "event_time_range": out_of_range(
            "event_at", "received_at", max_ahead, max_behind
        ),
    }
    payloads = extract_fields(bronze, (), valid_as="is_json")
    return (
        check_row_rules(payloads, {"json_parse": "NOT is_json"})
        .union(check_row_rules(events, event_rules))
        .union(
            check_row_rules(
                events,
                {"repository_id_present": "repository_id IS NULL"},
                scope="event_type",
            )
        )
        .union(check_unique(events, "unique_delivery_id", "delivery_id"))
        .union(
            check_referential_integrity(
                family_rows, events, "family_reference", "delivery_id"
            )
        )
    )


def webhook_count_reconciliation(bronze: DataFrame) -> DataFrame:
    """Count each arrival day's bronze rows by outcome: canonical, duplicate, conflict or validation failure.

    Rows are pre-aggregated by id and day, so the window over each id processes at most one row per day,
    regardless of how many duplicates the id has.
    """
    daily_counts = summarize(
        validate(bronze, carry=[f"{PARTITION_DATE} AS arrival_day"], timed=()),
        ["if(fault IS NULL, delivery_id, NULL) AS delivery_id", "fault", "arrival_day"],
        copies="count(*)",
        low="min(unhex(payload_sha256))",
        high="max(unhex(payload_sha256))",
        newest="max(struct(received_at, bronze_object_path, row_index))",
    )
    id_window = "OVER (PARTITION BY delivery_id, fault)"
    classified = daily_counts.selectExpr(
        "arrival_day",
        "copies",
        f"coalesce(fault, if(min(low) {id_window} != max(high) {id_window}, '{BATCH_CONFLICT}', NULL)) AS reason",
        f"newest = max(newest) {id_window} AS has_newest",
    ).selectExpr("*", "if(reason IS NULL AND has_newest, 1L, 0L) AS kept")
    outcomes = classified.selectExpr(
        "arrival_day",
        "stack(2, 'canonical', kept, coalesce(reason, 'duplicate'), copies - kept) AS (outcome, share)",
    )
    day_window = "OVER (PARTITION BY arrival_day)"
    return summarize(
        outcomes.filter("share > 0"), ["arrival_day", "outcome"], row_count="sum(share)"
    ).selectExpr(
        "*",
        f"sum(row_count) {day_window} AS day_source_rows",
        f"sum(if(outcome = 'canonical', row_count, 0)) {day_window} AS day_canonical_rows",
    )
