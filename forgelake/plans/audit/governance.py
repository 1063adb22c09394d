"""Gold aggregates of the canonical audit events: privileged changes, governance and git traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import ratio
from forgelake.functions.payload import text
from forgelake.operators.grouping import summarize
from forgelake.plans.silver import Silver

GIT_ACTIONS = ("git.clone", "git.fetch", "git.push")
BASELINE_DAYS = 28

# Maps each governance class to its count column.
_GOVERNANCE_COLUMNS = {
    "access": "access_changes",
    "branch_rules": "branch_rule_changes",
    "secrets": "secret_changes",
    "visibility": "visibility_changes",
    "security_control": "security_control_changes",
}
_COLUMNS = ("event_at", "action", "organization_id", "repository_id", "actor_id")
_REPOSITORY_DAY = ("to_date(event_at) AS event_day", "organization_id", "repository_id")


def current_classes(action_classes: DataFrame) -> DataFrame:
    """Return the latest classification version. Actions listed only in older versions are unclassified."""
    latest_version = action_classes.selectExpr("max(classification_version)").scalar()
    return action_classes.filter(
        action_classes["classification_version"] == latest_version
    )


def privileged_changes_daily(silver: Silver, action_classes: DataFrame) -> DataFrame:
    """Count classified events per day, repository and risk category, including organization-level events."""
    return summarize(
        silver.audit_events(*_COLUMNS).join(current_classes(action_classes), "action"),
        [*_REPOSITORY_DAY, "risk_category", "classification_version"],
        events="count(*)",
        distinct_actions="count(DISTINCT action)",
        distinct_actors="count(DISTINCT actor_id)",
    )


def repository_governance_daily(silver: Silver, action_classes: DataFrame) -> DataFrame:
    """Count changes in each governance class, and distinct actors, per repository and day."""
    governance_actions = current_classes(action_classes).filter(
        "governance_class IS NOT NULL"
    )
    return summarize(
        silver.audit_events(*_COLUMNS)
        .filter("repository_id IS NOT NULL")
        .join(governance_actions, "action"),
        _REPOSITORY_DAY,
        **{
            column: f"count_if(governance_class = '{name}')"
            for name, column in _GOVERNANCE_COLUMNS.items()
        },
        administrative_actors="count(DISTINCT actor_id)",
    )


def git_activity_daily(silver: Silver, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Count daily clones, fetches and pushes per repository and compare them with a trailing average.

    The average excludes the current day and counts days without events as zero.
    """
    protocol = text("protocol", "transport_protocol_name")
    events = silver.audit_events(*_COLUMNS, "source_ip", protocol, actions=GIT_ACTIONS)
    daily = summarize(
        events,
        [*_REPOSITORY_DAY, "substring_index(action, '.', -1) AS operation"],
        events="count(*)",
        distinct_actors="count(DISTINCT actor_id)",
        distinct_source_ips="count(DISTINCT source_ip)",
        http_events="count_if(protocol = 'http')",
        ssh_events="count_if(protocol = 'ssh')",
        other_events="count(*) - count_if(protocol IN ('http', 'ssh'))",
    )
    baseline_window = (
        "OVER (PARTITION BY organization_id, repository_id, operation ORDER BY unix_date(event_day) "
        f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    return daily.selectExpr(
        "*", f"coalesce(sum(events) {baseline_window}, 0) / {baseline_days} AS baseline"
    ).selectExpr("*", f"{ratio('events', 'baseline')} AS volume_ratio")
