"""Correlate audit events with webhook activity by repository ID and time proximity.

A range join between changes and merges would compare every pair of rows in a busy repository. Instead, one
side is pre-aggregated to one row per repository and day. Events on the same day are less than 24 hours apart,
so their +/-24-hour windows overlap into one contiguous interval, which that row represents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import percent
from forgelake.operators.grouping import summarize
from forgelake.plans.audit.governance import current_classes
from forgelake.plans.silver import Silver
from forgelake.plans.webhooks.pull_requests import current_states

# Audit actions that weaken branch protection or change write access.
PRIVILEGED_ACTIONS = (
    "protected_branch.destroy",
    "repository_ruleset.destroy",
    "repo.update_member",
)

_REPOSITORY_DAY = ["event_day", "repository_id"]
_ONE_DAY = "INTERVAL 24 HOURS"


def audit_webhook_repository_activity(
    audit_records: DataFrame, webhook_bronze: DataFrame
) -> DataFrame:
    """Count bronze audit and webhook events for every repository present in either source."""
    audit_counts = summarize(
        audit_records.filter("repository_id IS NOT NULL"),
        ["repository_id"],
        audit_event_count="count(*)",
        audit_actor_count="count(DISTINCT actor_id)",
    )
    deliveries_by_name = summarize(
        webhook_bronze.filter("repository.id IS NOT NULL"),
        ["repository.id AS repository_id", "repository.full_name AS name"],
        deliveries="count(*)",
    )
    webhook_counts = summarize(
        deliveries_by_name,
        ["repository_id"],
        repository="max(name)",
        webhook_event_count="sum(deliveries)",
    )
    count_columns = ("audit_event_count", "audit_actor_count", "webhook_event_count")
    return audit_counts.join(webhook_counts, "repository_id", "full").selectExpr(
        "repository_id",
        "repository",
        *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
    )


def privileged_changes_near_merges(silver: Silver) -> DataFrame:
    """Count privileged changes per repository and day, and the pull requests merged within 24 hours of one."""
    changes = silver.audit_events(
        "event_at", "repository_id", actions=PRIVILEGED_ACTIONS
    )
    daily_changes = summarize(
        changes.filter("repository_id IS NOT NULL"),
        ["to_date(event_at) AS event_day", "repository_id"],
        privileged_events="count(*)",
        span_start=f"min(event_at) - {_ONE_DAY}",
        span_end=f"max(event_at) + {_ONE_DAY}",
    )
    return summarize(
        _expand_to_adjacent_days(_merges(silver)).join(
            daily_changes, _REPOSITORY_DAY, "right"
        ),
        [*_REPOSITORY_DAY, "privileged_events"],
        pull_requests_merged="count_if(merged_at BETWEEN span_start AND span_end)",
    )


def pr_audit_correlation_daily(silver: Silver, action_classes: DataFrame) -> DataFrame:
    """Count merges, governance changes and the links between them per repository and day.

    A link is direct if the change references a merged pull request, otherwise heuristic if its repository has
    a merge within 24 hours. The percentage of direct links indicates how reliable the correlation is.
    """
    governance_actions = current_classes(action_classes).filter(
        "governance_class IN ('branch_rules', 'access')"
    )
    merges = _merges(silver)
    # A merge matches all of its own day, the next day up to near_until, and the previous day from near_from.
    daily_merges = summarize(
        _expand_to_adjacent_days(merges),
        _REPOSITORY_DAY,
        merges="count_if(shift = 0)",
        near_until=f"max(if(shift = 1, merged_at, NULL)) + {_ONE_DAY}",
        near_from=f"min(if(shift = -1, merged_at, NULL)) - {_ONE_DAY}",
    )
    changes = (
        silver.audit_events("event_at", "action", "repository_id", "pull_request_id")
        .filter("repository_id IS NOT NULL")
        .join(governance_actions, "action")
        .selectExpr("*", "to_date(event_at) AS event_day")
        .join(
            merges.selectExpr("pull_request_id", "true AS names_merge"),
            "pull_request_id",
            "left",
        )
        .join(daily_merges, _REPOSITORY_DAY, "left")
        .selectExpr(
            *_REPOSITORY_DAY,
            "governance_class",
            "CASE WHEN names_merge THEN 'direct' "
            "WHEN merges > 0 OR event_at <= near_until OR event_at >= near_from THEN 'heuristic' END AS link",
        )
    )
    merge_counts = daily_merges.filter("merges > 0").select(*_REPOSITORY_DAY, "merges")
    return summarize(
        changes.unionByName(merge_counts, allowMissingColumns=True),
        _REPOSITORY_DAY,
        pull_requests_merged="coalesce(sum(merges), 0)",
        branch_rule_changes="count_if(governance_class = 'branch_rules')",
        access_changes="count_if(governance_class = 'access')",
        branch_rule_changes_near_merge="count_if(governance_class = 'branch_rules' AND link IS NOT NULL)",
        access_changes_near_merge="count_if(governance_class = 'access' AND link IS NOT NULL)",
        direct_changes="count_if(link = 'direct')",
        heuristic_changes="count_if(link = 'heuristic')",
        direct_percent=percent("count_if(link = 'direct')", "count(link)"),
    )


def _merges(silver: Silver) -> DataFrame:
    states = current_states(silver, "repository_id", "merged_at")
    return states.select("pull_request_id", "repository_id", "merged_at").dropna()


def _expand_to_adjacent_days(merges: DataFrame) -> DataFrame:
    """Explode each merge into rows for the previous, same and next day (``shift`` of -1, 0 and 1)."""
    shifted = merges.selectExpr(
        "repository_id", "merged_at", "explode(array(-1, 0, 1)) AS shift"
    )
    return shifted.selectExpr("*", "date_add(to_date(merged_at), shift) AS event_day")
