"""Assistant seats. The platform exposes only the current state, so history is derived by comparing snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from forgelake.operators.grouping import summarize

SEAT_DAY_KEY = ("organization_id", "snapshot_day")
IDLE_AFTER = timedelta(days=30)
_SNAPSHOT_KEY = ("organization_id", "snapshot_at")


def daily_seats(seat_snapshots: DataFrame) -> DataFrame:
    """Return one row per seat from each organization's latest complete snapshot of each day.

    Incomplete snapshots are ignored because their missing seats would look like removals.
    """
    seats = summarize(
        seat_snapshots,
        [*_SNAPSHOT_KEY, "assignee_id"],
        **{
            column: f"max({column})"
            for column in (
                "assignee_login",
                "assigning_team_id",
                "plan_type",
                "pending_cancellation_date",
            )
        },
        created_at="min(created_at)",
        last_activity_at="max(last_activity_at)",
    )
    snapshot_completeness = summarize(
        seat_snapshots,
        _SNAPSHOT_KEY,
        complete="count(DISTINCT assignee_id) = max(total_seats)",
    )
    latest_snapshots = summarize(
        snapshot_completeness.filter("complete"),
        ["organization_id", "to_date(snapshot_at) AS snapshot_day"],
        snapshot_at="max(snapshot_at)",
    )
    return seats.join(latest_snapshots, list(_SNAPSHOT_KEY))


def seat_changes_daily(
    seats: DataFrame, idle_after: timedelta = IDLE_AFTER
) -> DataFrame:
    """Count seats added, removed, idle and pending cancellation for each day in :func:`daily_seats`.

    A seat is retained if it was last listed on its organization's previous snapshot day. Both windows used for
    this check have one row per day in each partition, regardless of the organization's seat count.
    """
    idle_condition = f"unix_micros(snapshot_at) - unix_micros(last_activity_at) > {idle_after // timedelta(microseconds=1)}"
    last_listed_expr = "lag(snapshot_day) OVER (PARTITION BY organization_id, assignee_id ORDER BY snapshot_day)"
    cohorts = summarize(
        seats.selectExpr("*", f"{last_listed_expr} AS last_listed"),
        [*SEAT_DAY_KEY, "last_listed"],
        seats="count(*)",
        inactive=f"count_if(last_activity_at IS NULL OR {idle_condition})",
        pending_cancellation="count(pending_cancellation_date)",
    )
    daily_counts = summarize(
        cohorts,
        SEAT_DAY_KEY,
        **{
            column: f"sum({column})"
            for column in ("seats", "inactive", "pending_cancellation")
        },
        newest="max(struct(last_listed, seats))",
    )
    org_window = "OVER (PARTITION BY organization_id ORDER BY snapshot_day)"
    with_previous_day = daily_counts.selectExpr(
        "*",
        f"lag(snapshot_day) {org_window} AS previous_day",
        f"lag(seats) {org_window} AS seats_before",
    )
    retained_count_expr = "CASE WHEN newest.last_listed = previous_day THEN newest.seats WHEN previous_day IS NOT NULL THEN 0 END"
    return with_previous_day.selectExpr(
        *SEAT_DAY_KEY,
        "previous_day",
        "seats",
        f"seats - {retained_count_expr} AS added",
        f"seats_before - {retained_count_expr} AS removed",
        "inactive",
        "pending_cancellation",
    )
