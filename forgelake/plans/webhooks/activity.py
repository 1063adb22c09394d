"""Daily repository activity: pushes, security alerts and aggregates across all event families."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.text import first_matching_label
from forgelake.operators.grouping import summarize
from forgelake.plans.silver import Silver
from forgelake.plans.webhooks.families import (
    ISSUES,
    PULL_REQUESTS,
    PUSHES,
    SECURITY_ALERTS,
)


def push_activity_daily(silver: Silver) -> DataFrame:
    """Count pushes, commits and force pushes per head commit day, repository and ref."""
    branch_keys = ["organization_login", "repository_full_name", "ref"]
    return summarize(
        silver.family(
            PUSHES, *branch_keys, "commit_count", "distinct_commit_count", "forced"
        ),
        ["to_date(event_at) AS event_day", *branch_keys],
        push_deliveries="count(*)",
        commits="sum(commit_count)",
        distinct_commits="sum(distinct_commit_count)",
        force_pushes="count_if(forced)",
    )


def push_volume_daily(silver: Silver) -> DataFrame:
    """Count pushes and force pushes per received day, since the head commit timestamp may be much older."""
    return summarize(
        silver.family(PUSHES, "forced"),
        ["to_date(received_at) AS received_day"],
        push_deliveries="count(*)",
        force_pushes="count_if(forced)",
    )


def security_alert_transitions(silver: Silver) -> DataFrame:
    """Return every state change of a code, dependency or secret alert. ``state`` may be null for a withdrawal."""
    alert_keys = ("alert_kind", "repository_full_name", "alert_number")
    state_columns = (
        "state",
        "severity",
        "resolution",
        "dependency_package",
        "dependency_version_requirement",
    )
    return silver.family(SECURITY_ALERTS, *alert_keys, *state_columns).select(
        "delivery_id", "event_at", *alert_keys, "action", *state_columns
    )


def security_alert_activity_daily(silver: Silver) -> DataFrame:
    """Count alert transitions per day, kind, state and severity. Alert numbers are only unique within a repository."""
    alert_keys = ("organization_id", "repository_id", "alert_kind", "alert_number")
    return summarize(
        silver.family(SECURITY_ALERTS, *alert_keys, "state", "severity"),
        [
            "to_date(event_at) AS event_day",
            "organization_id",
            "alert_kind",
            "action",
            "state",
            "severity",
        ],
        transitions="count(*)",
        alerts="count(DISTINCT repository_id, alert_number)",
        repositories="count(DISTINCT repository_id)",
    )


def repository_activity_daily(silver: Silver) -> DataFrame:
    """Count pushes, pull requests, issues, workflows, contributors and alerts per repository and day.

    Each delivery has at most one entity transition and one sender. Unpivoting and pre-aggregating these two
    gives eight exact distinct counts while avoiding Spark's Expand, which would emit nine copies of every row.
    """
    entity_id_columns = {
        "pull_request": "pull_request_id",
        "issues": "issue_id",
        "workflow_run": "workflow_run_id",
        "workflow_job": "workflow_job_id",
    }
    distinct_count_conditions = {
        "pull_requests_opened": "event_type = 'pull_request' AND action = 'opened'",
        "pull_requests_merged": "event_type = 'pull_request' AND action = 'closed' AND merged",
        "pull_requests_closed": "event_type = 'pull_request' AND action = 'closed'",
        "issues_opened": "event_type = 'issues' AND action = 'opened'",
        "issues_closed": "event_type = 'issues' AND action = 'closed'",
        "workflow_runs": "event_type = 'workflow_run' AND action = 'completed'",
        "workflow_jobs": "event_type = 'workflow_job' AND action = 'completed'",
    }
    row_count_conditions = {
        "pushes": PUSHES.selector,
        "security_alert_changes": SECURITY_ALERTS.selector,
    }
    cases = " ".join(
        f"WHEN '{event_type}' THEN {column}"
        for event_type, column in entity_id_columns.items()
    )
    entity_id_expr = f"CASE event_type {cases} END"
    contributor_expr = f"if({PUSHES.selector} OR {PULL_REQUESTS.selector} OR {ISSUES.selector}, sender_id, NULL)"
    group_keys = ["event_day", "organization_id", "repository_id"]
    unpivoted = (
        silver.all_families(
            *group_keys[1:],
            "sender_id",
            "commit_count",
            "merged",
            *entity_id_columns.values(),
        )
        .filter("repository_id IS NOT NULL")
        .selectExpr(
            "*",
            "to_date(event_at) AS event_day",
            f"{first_matching_label(distinct_count_conditions | row_count_conditions)} AS marks",
        )
        .selectExpr(
            *group_keys,
            "commit_count",
            f"stack(2, marks, nvl2(marks, {entity_id_expr}, NULL), 'active_contributors', {contributor_expr}) AS (measure, member)",
        )
    )
    pre_aggregated = summarize(
        unpivoted,
        [*group_keys, "measure", "member"],
        deliveries="count(*)",
        commits="sum(commit_count)",
    )
    return summarize(
        pre_aggregated,
        group_keys,
        pushes="sum(if(measure = 'pushes', deliveries, 0))",
        commits="sum(if(measure = 'pushes', coalesce(commits, 0), 0))",
        **{
            name: f"count(member) FILTER (WHERE measure = '{name}')"
            for name in (*distinct_count_conditions, "active_contributors")
        },
        security_alert_changes="sum(if(measure = 'security_alert_changes', deliveries, 0))",
    )


def family_activity_daily(silver: Silver) -> DataFrame:
    """Count deliveries, distinct repositories and distinct senders per event day and family."""
    return summarize(
        silver.events("event_family", "repository_id", "sender_id"),
        ["to_date(event_at) AS event_day", "event_family"],
        deliveries="count(*)",
        repositories="count(DISTINCT repository_id)",
        senders="count(DISTINCT sender_id)",
    )
