"""Size and age metrics for the quarantine backlog."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forgelake.functions.times import business_micros_between, seconds_between
from forgelake.operators.grouping import summarize

OVERDUE_AFTER = timedelta(hours=24)


def quarantine_backlog(
    webhook_entries: DataFrame,
    events: DataFrame,
    audit_entries: DataFrame,
    usage_entries: DataFrame,
    as_of: datetime,
    overdue_after: timedelta = OVERDUE_AFTER,
) -> DataFrame:
    """Count resolved, open and overdue entries per source, reason and arrival day, with the oldest open entry's age.

    A webhook entry is resolved once its delivery ID appears in ``events``; all other entries stay open. An open entry
    is overdue if it has no timestamp or is older than ``overdue_after``, excluding weekends.
    """
    stored = events.selectExpr("delivery_id", "true AS is_stored")
    webhooks = webhook_entries.join(stored, "delivery_id", "left").selectExpr(
        "'webhook' AS source",
        "reason",
        "received_at AS entered_at",
        "is_stored IS NULL AS is_open",
    )
    # Replaying an audit object quarantines it again, so deduplicate to count each entry once.
    dedup_keys = [
        "source_object_key",
        "source_object_version",
        "source_record_index",
        "reason",
    ]
    audit = summarize(audit_entries, dedup_keys, since="min(arrived_at)").selectExpr(
        "'audit'", "reason", "since", "true"
    )
    entries = webhooks.union(audit).union(
        usage_entries.selectExpr("source", "reason", "landed_at", "true")
    )
    is_within_deadline = f"{business_micros_between('entered_at', 'as_of')} <= {overdue_after // timedelta(microseconds=1)}"
    return summarize(
        entries.withColumn("as_of", lit(as_of)),
        ["source", "reason", "to_date(entered_at) AS entry_day"],
        entries="count(*)",
        resolved_entries="count_if(NOT is_open)",
        open_entries="count_if(is_open)",
        overdue_entries=f"count_if(is_open AND ({is_within_deadline}) IS NOT TRUE)",
        oldest_open_at="min(if(is_open, entered_at, NULL))",
        oldest_open_seconds=f"max(if(is_open, {seconds_between('entered_at', 'as_of')}, NULL))",
    )
