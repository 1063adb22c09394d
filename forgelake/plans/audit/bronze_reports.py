"""Operational reports on the bronze audit table: volume, latency, duplicates and source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from forgelake.days import DayRange, filter_by_day_range
from forgelake.functions.measures import percentiles
from forgelake.functions.times import seconds_between, seconds_if_ordered
from forgelake.operators.grouping import summarize
from forgelake.plans.audit.events import (
    COPY_ORDER,
    HAS_ACTION,
    IS_AUDIT,
    deduplicate_records,
    get_latest_records,
)

_LATENCY = seconds_between("event_timestamp", "normalized_at")
_EVENT_HOUR = "date_trunc('hour', event_timestamp) AS event_hour"
_INGEST_DAY = "to_date(normalized_at) AS ingest_day"


def recent_audit_records(records: DataFrame, count: int = 100) -> DataFrame:
    """Return the most recent records with their source file, omitting IP addresses and payloads."""
    recent_records = records.orderBy(
        "event_timestamp", *COPY_ORDER, ascending=False
    ).limit(count)
    return recent_records.selectExpr(
        "event_timestamp",
        "action",
        "actor",
        "organization",
        "repository",
        "operation_type",
        "normalized_at",
        "source_object_key",
    )


def audit_category_hourly(records: DataFrame) -> DataFrame:
    """Count rows (including duplicates), distinct actors and distinct repositories by event hour and category."""
    return summarize(
        records,
        [_EVENT_HOUR, "action_category"],
        event_count="count(*)",
        distinct_actors="count(DISTINCT actor_id)",
        distinct_repositories="count(DISTINCT repository_id)",
    )


def audit_latency_by_category(records: DataFrame) -> DataFrame:
    """Summarize event-to-normalization latency in seconds by category. Keeps negative values to expose clock skew."""
    return summarize(
        records.selectExpr("action_category", f"{_LATENCY} AS latency"),
        ["action_category"],
        event_count="count(*)",
        avg_latency_seconds="avg(latency)",
        **percentiles("latency", median_latency_seconds=0.5, p95_latency_seconds=0.95),
        max_latency_seconds="max(latency)",
    )


def api_request_outcomes(records: DataFrame) -> DataFrame:
    """Count audited API requests by method, route and status, omitting IP addresses and paths."""
    return summarize(
        records.filter("action = 'api.request'"),
        ["request_method", "route", "status_code"],
        request_count="count(*)",
        distinct_actors="count(DISTINCT actor_id)",
    )


def audit_duplicate_documents(records: DataFrame) -> DataFrame:
    """Return documents with more than one row, flagging those with conflicting payloads."""
    return summarize(
        records,
        ["document_id"],
        occurrence_count="count(*)",
        source_object_count="count(DISTINCT source_object_key)",
        payload_versions="count(DISTINCT payload_sha256)",
        integrity_conflict="count(DISTINCT payload_sha256) > 1",
        first_normalized_at="min(normalized_at)",
        last_normalized_at="max(normalized_at)",
    ).filter("occurrence_count > 1")


def audit_source_objects(records: DataFrame) -> DataFrame:
    """Count rows, index gaps left by quarantined records, and normalization passes per source file."""
    return summarize(
        records,
        ["source_object_key", "source_object_version"],
        normalized_record_count="count(*)",
        first_record_index="min(source_record_index)",
        last_record_index="max(source_record_index)",
        distinct_records="count(DISTINCT source_record_index)",
        missing_records="max(source_record_index) + 1L - count(DISTINCT source_record_index)",
        first_normalized_at="min(normalized_at)",
        passes="count(DISTINCT normalized_at)",
    )


def audit_volume_daily(records: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Count events by latest normalization date and operation type, with daily totals."""
    operation_expr = "nvl(operation_type, 'Unspecified') AS operation"
    events = _get_ingested_records(records, days).selectExpr(
        _INGEST_DAY, operation_expr, "actor"
    )
    totals = events.groupingSets(
        [["ingest_day", "operation"], ["ingest_day"]], "ingest_day", "operation"
    ).agg(expr("count(*) AS events"), expr("count(DISTINCT actor) AS actors"))
    # The row with a null operation is the daily subtotal, so max() over the day returns its counts.
    day_window = "OVER (PARTITION BY ingest_day)"
    return totals.selectExpr(
        "* EXCEPT (actors)",
        f"max(events) {day_window} AS day_events",
        f"max(actors) {day_window} AS day_distinct_actors",
    ).filter("operation IS NOT NULL")


def audit_top_categories_daily(
    records: DataFrame, days: DayRange | None = None, count: int = 10
) -> DataFrame:
    """Return daily event counts for the top ``count`` categories overall, breaking ties by name ascending."""
    daily_counts = summarize(
        _get_ingested_records(records, days),
        [_INGEST_DAY, "nvl(action_category, 'Uncategorized') AS category"],
        events="count(*)",
    )
    category_totals = summarize(daily_counts, ["category"], total="sum(events)")
    top_categories = category_totals.orderBy(
        ["total", "category"], ascending=[False, True]
    ).limit(count)
    return daily_counts.join(broadcast(top_categories), "category", "left_semi").select(
        daily_counts.columns
    )


def audit_delay_daily(records: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Return the daily median and p95 delay, in minutes, from an event to its latest normalization."""
    return summarize(
        _get_ingested_records(records, days).filter("normalized_at >= event_timestamp"),
        [_INGEST_DAY],
        events="count(*)",
        **percentiles(f"{_LATENCY} / 60", median_minutes=0.5, p95_minutes=0.95),
    )


def audit_activity_hourly(records: DataFrame) -> DataFrame:
    """Aggregate events, duplicates, conflicts and ingestion lag by hour, enterprise, organization and action.

    A document with conflicting duplicates counts as a conflict and is excluded from all other metrics.
    """
    return _hourly_activity(records.filter(IS_AUDIT), "document_id", "count(*)")


def hourly_activity_from_lineage(
    lineage: DataFrame, singletons: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`audit_activity_hourly` from the complete stored lineage of a set of events.

    Events with only one lineage row can be passed separately as ``singletons`` to skip the deduplication shuffle.
    """
    return _hourly_activity(lineage, "event_key", "sum(bronze_rows)", singletons)


def _get_ingested_records(records: DataFrame, days: DayRange | None) -> DataFrame:
    return get_latest_records(filter_by_day_range(records, "normalized_at", days))


def _hourly_activity(
    records: DataFrame,
    key_col: str,
    row_count_expr: str,
    singletons: DataFrame | None = None,
) -> DataFrame:
    group_cols = ["business_id", "organization_id", "action"]
    facts = {
        "actor": "actor_id",
        "repository": "repository_id",
        "address": "source_ip",
        "bot": "actor_is_bot",
        "programmatic": "programmatic_access_type IS NOT NULL",
        "lag": seconds_if_ordered("event_timestamp", "normalized_at"),
    }
    projection = (
        "*",
        _EVENT_HOUR,
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in facts.items())}) AS facts",
    )
    value_cols = ["event_hour", *group_cols, "facts"]
    documents = deduplicate_records(
        records.filter(HAS_ACTION).selectExpr(*projection),
        key_col,
        value_cols,
        row_count_expr,
    )
    if singletons is not None:
        singleton_docs = singletons.filter(HAS_ACTION).selectExpr(*projection)
        documents = documents.union(
            singleton_docs.selectExpr(
                key_col, *value_cols, "bronze_rows", "nvl2(payload_sha256, false, NULL)"
            )
        )
    return summarize(
        documents.selectExpr("*", "if(conflicting, NULL, facts) AS sound"),
        ["event_hour", *group_cols],
        events="count_if(NOT conflicting)",
        duplicate_deliveries="sum(if(conflicting, 0, copies - 1))",
        integrity_conflicts="count_if(conflicting)",
        distinct_actors="count(DISTINCT sound.actor)",
        distinct_repositories="count(DISTINCT sound.repository)",
        distinct_source_ips="count(DISTINCT sound.address)",
        bot_events="count_if(sound.bot)",
        programmatic_events="count_if(sound.programmatic)",
        **percentiles("sound.lag", median_lag_seconds=0.5, p95_lag_seconds=0.95),
    )
