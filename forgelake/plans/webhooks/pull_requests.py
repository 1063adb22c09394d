"""Pull request state, flow and size metrics. Duplicate and reopened pull requests are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.days import DayRange, filter_by_day_range
from forgelake.functions.measures import percentiles
from forgelake.functions.text import first_matching_label
from forgelake.functions.times import seconds_between, seconds_unless_negative
from forgelake.operators.grouping import latest_by, summarize
from forgelake.plans.silver import Silver, recency_order
from forgelake.plans.webhooks.families import PULL_REQUESTS

STATE_ORDER = recency_order("updated_at")


def current_states(silver: Silver, *columns: str) -> DataFrame:
    """Return ``columns`` from each pull request's latest delivery. Nulls are not filled from earlier deliveries."""
    return latest_by(
        _state_changes_with_id(silver, "updated_at", *columns),
        ["pull_request_id"],
        STATE_ORDER,
    )


def pull_requests_current(silver: Silver) -> DataFrame:
    """Return the latest known state of each pull request."""
    columns = (
        "repository_id",
        "pull_request_number",
        "title",
        "state",
        "draft",
        "merged",
        "author_id",
        "additions",
        "deletions",
        "commits",
        "created_at",
    )
    return current_states(silver, *columns, "closed_at", "merged_at").selectExpr(
        "pull_request_id",
        "delivery_id",
        "action",
        *columns,
        "updated_at",
        "closed_at",
        "merged_at",
        "received_at",
    )


def pull_request_activity_daily(silver: Silver) -> DataFrame:
    """Count the distinct pull requests opened, merged and closed unmerged on each day."""
    activity = first_matching_label(
        {
            "opened": "action = 'opened'",
            "merged": "merged",
            "closed_unmerged": "NOT merged",
        }
    )
    activity_time = "CASE WHEN action = 'opened' THEN created_at WHEN merged THEN merged_at WHEN NOT merged THEN closed_at END"
    activities = (
        _state_changes(
            silver, "pull_request_id", "merged", "created_at", "merged_at", "closed_at"
        )
        .filter("action IN ('opened', 'closed')")
        .selectExpr(
            f"to_date({activity_time}) AS activity_day",
            f"{activity} AS activity",
            "pull_request_id",
        )
        .filter("activity_day IS NOT NULL")
        .distinct()
    )
    activity_types = ("opened", "merged", "closed_unmerged")
    count_exprs = {
        name: f"count(pull_request_id) FILTER (WHERE activity = '{name}')"
        for name in activity_types
    }
    return summarize(activities, ["activity_day"], **count_exprs)


def pull_request_actions_daily(silver: Silver) -> DataFrame:
    """Count open and close events per day and repository. A pull request closed twice is counted twice."""
    return summarize(
        _state_changes(silver, "organization_login", "repository_full_name", "merged"),
        [
            "to_date(event_at) AS event_day",
            "organization_login",
            "repository_full_name",
        ],
        opened="count_if(action = 'opened')",
        merged="count_if(action = 'closed' AND merged)",
        closed_unmerged="count_if(action = 'closed' AND merged IS NOT TRUE)",
    )


def pull_request_time_to_close(silver: Silver) -> DataFrame:
    """Return a single row with the number of closed pull requests and their mean hours to first close."""
    changes = _state_changes_with_id(silver, "created_at", "closed_at")
    closures = changes.filter(
        "action = 'closed' AND created_at IS NOT NULL AND closed_at IS NOT NULL"
    )
    durations = summarize(
        closures,
        ["pull_request_id"],
        seconds=seconds_between("min(created_at)", "min(closed_at)"),
    )
    totals = summarize(
        durations, [], closed="count(*)", seconds="sum(cast(seconds AS decimal(20,0)))"
    )
    # A hundredth of an hour is 36 seconds. Integer arithmetic guarantees half-up rounding; doubles do not.
    hundredths = (
        "sign(seconds) * ((abs(seconds) + 18 * closed) div nullif(36 * closed, 0))"
    )
    return totals.selectExpr(
        "closed AS pull_requests_closed", f"{hundredths} / 100 AS average_hours_open"
    )


def pull_request_size_cohorts(
    silver: Silver, days: DayRange | None = None
) -> DataFrame:
    """Compute mean commits and changed lines by creation day, using each metric's latest non-null snapshot."""

    def build_latest_snapshot_expr(*columns: str) -> str:
        all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"max(struct({', '.join([*STATE_ORDER, 'created_at', *columns])})) FILTER (WHERE {all_non_null})"

    changes = _state_changes_with_id(
        silver, "created_at", "updated_at", "commits", "additions", "deletions"
    )
    latest_metrics = summarize(
        filter_by_day_range(changes, "created_at", days).filter(
            "created_at IS NOT NULL"
        ),
        ["pull_request_id"],
        counted=build_latest_snapshot_expr("commits"),
        sized=build_latest_snapshot_expr("additions", "deletions"),
    )
    snapshots = latest_metrics.selectExpr(
        "stack(2, counted.created_at, counted.commits, NULL, NULL, "
        "sized.created_at, NULL, sized.additions, sized.deletions) AS (created_at, commits, additions, deletions)"
    )
    return summarize(
        snapshots.filter("created_at IS NOT NULL"),
        ["to_date(created_at) AS created_day"],
        prs_with_commits="count(commits)",
        prs_with_size="count(additions)",
        avg_commits_per_pr="avg(commits)",
        avg_lines_added="avg(additions)",
        avg_lines_deleted="avg(deletions)",
    )


def time_to_merge_daily(silver: Silver, days: DayRange | None = None) -> DataFrame:
    """Compute the median and p95 hours from creation to merge, by merge day."""
    changes = filter_by_day_range(
        _state_changes_with_id(silver, "merged", "created_at", "merged_at"),
        "merged_at",
        days,
    )
    merges = summarize(
        changes.filter("action = 'closed' AND merged AND merged_at IS NOT NULL"),
        ["pull_request_id"],
        created_at="min(created_at)",
        merged_at="max(merged_at)",
    )
    return summarize(
        merges.filter("created_at <= merged_at"),
        ["to_date(merged_at) AS merge_day"],
        merged_pull_requests="count(*)",
        **percentiles(
            f"{seconds_between('created_at', 'merged_at')} / 3600",
            median_hours=0.5,
            p95_hours=0.95,
        ),
    )


def pull_request_flow_daily(silver: Silver) -> DataFrame:
    """Count opens, closes and reviews per day and repository, with time to first review and time to merge.

    Deliveries are pre-aggregated to one row per group, pull request and step. This avoids distinct counts and
    limits the window that finds each first review to one row per active day.
    """
    steps = {
        "opened": "event_type = 'pull_request' AND action = 'opened'",
        "marked_ready": "event_type = 'pull_request' AND action = 'ready_for_review'",
        "merged": "event_type = 'pull_request' AND action = 'closed' AND merged",
        "closed_unmerged": "event_type = 'pull_request' AND action = 'closed'",
        "reviews": "event_type = 'pull_request_review' AND action = 'submitted'",
        "review_comments": "event_type = 'pull_request_review_comment' AND action = 'created'",
    }
    group_keys = ["organization_id", "repository_id"]
    deliveries = silver.family(
        PULL_REQUESTS, *group_keys, "pull_request_id", "merged", "created_at"
    )
    preaggregated = summarize(
        deliveries.filter("pull_request_id IS NOT NULL"),
        [
            "to_date(event_at) AS event_day",
            *group_keys,
            "pull_request_id",
            f"{first_matching_label(steps)} AS step",
        ],
        deliveries="count(*)",
        earliest=f"min(struct(event_at, delivery_id, {seconds_unless_negative('created_at', 'event_at')} AS age))",
    ).selectExpr(
        "*",
        "if(earliest = min(earliest) OVER (PARTITION BY pull_request_id, step), earliest.age, NULL) age",
    )

    def build_duration_percentiles(step: str, metric: str) -> dict[str, str]:
        return percentiles(
            f"if(step = '{step}', age, NULL)",
            **{f"median_{metric}": 0.5, f"p95_{metric}": 0.95},
        )

    return summarize(
        preaggregated,
        ["event_day", *group_keys],
        **{
            step: f"count_if(step = '{step}')"
            for step in ("opened", "marked_ready", "merged", "closed_unmerged")
        },
        **{
            step: f"sum(if(step = '{step}', deliveries, 0))"
            for step in ("reviews", "review_comments")
        },
        **build_duration_percentiles("reviews", "seconds_to_first_review"),
        **build_duration_percentiles("merged", "seconds_to_merge"),
    )


def _state_changes(silver: Silver, *columns: str) -> DataFrame:
    return silver.family(PULL_REQUESTS, *columns, types=["pull_request"])


def _state_changes_with_id(silver: Silver, *columns: str) -> DataFrame:
    return _state_changes(silver, "pull_request_id", *columns).filter(
        "pull_request_id IS NOT NULL"
    )
