"""Check collected usage reports for completeness and reconcile them against the platform's reported totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.text import first_matching_label
from forgelake.operators.grouping import summarize
from forgelake.plans.silver import Silver
from forgelake.plans.usage.records import filter_valid_metadata
from forgelake.plans.usage.tables import USERS

_WINDOW_KEY = ("enterprise_id", "report_start_day", "report_end_day")
_COUNTERS = {
    "interactions": "user_initiated_interaction_count",
    "generations": "code_generation_activity_count",
    "acceptances": "code_acceptance_activity_count",
}


def usage_report_coverage(envelopes: DataFrame) -> DataFrame:
    """Count each report's collections, and the rows, users, repositories and teams in its latest collection."""
    report_key = ["enterprise_slug", "report_day", "report_type"]
    metrics = {
        "source_rows": "count(*)",
        "users": "count(DISTINCT user_id)",
        "repositories": "count(DISTINCT repository_id)",
        "teams": "count(DISTINCT team_id)",
    }
    collection_stats = summarize(
        filter_valid_metadata(envelopes, "usage"),
        [*report_key, "collection_date"],
        **metrics,
    )
    report_stats = summarize(
        collection_stats,
        report_key,
        latest=f"max(struct(collection_date, {', '.join(metrics)}))",
        collections="count(*)",
    )
    return report_stats.select(
        *report_key,
        "latest.collection_date",
        "collections",
        *(f"latest.{name}" for name in metrics),
    )


def usage_window_reconciliation(silver: Silver, windows: DataFrame) -> DataFrame:
    """Compare each user's reported rolling-window totals with the sum of their daily records.

    Only the latest retrieval of each window is used. Windows are exploded into days to allow an equi-join
    with the daily records, since a date range join would compare all of an enterprise's rows.
    """
    latest_retrievals = summarize(
        windows, _WINDOW_KEY, retrieved_at="max(retrieved_at)"
    )
    reported_totals = windows.join(
        latest_retrievals, [*_WINDOW_KEY, "retrieved_at"], "left_semi"
    ).selectExpr(
        *_WINDOW_KEY,
        "user_id",
        "retrieved_at",
        *(f"{column} AS window_{name}" for name, column in _COUNTERS.items()),
    )
    window_days = latest_retrievals.filter(
        "report_start_day <= report_end_day"
    ).selectExpr(
        *_WINDOW_KEY,
        "explode(sequence(report_start_day, report_end_day)) AS report_day",
    )
    daily_records = (
        silver.usage(USERS, "enterprise_id", "user_id", *_COUNTERS.values())
        .join(window_days, ["enterprise_id", "report_day"])
        .select(*_WINDOW_KEY, "user_id", "report_day", *_COUNTERS.values())
    )
    user_totals = summarize(
        reported_totals.unionByName(daily_records, allowMissingColumns=True),
        [*_WINDOW_KEY, "user_id"],
        **{f"window_{name}": f"max(window_{name})" for name in _COUNTERS},
        **{f"daily_{name}": f"sum({column})" for name, column in _COUNTERS.items()},
        days="count(report_day)",
        is_reported="count(retrieved_at) > 0",
    )
    status_conditions = {
        "only_window": "days = 0",
        "only_daily": "NOT is_reported",
        "match": " AND ".join(f"window_{name} <=> daily_{name}" for name in _COUNTERS),
    }
    return user_totals.selectExpr(
        "* EXCEPT (is_reported)",
        f"{first_matching_label(status_conditions, 'mismatch')} AS status",
    )
