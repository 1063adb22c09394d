"""Assistant adoption and usage metrics by enterprise, adoption phase, team and user."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import percent, ratio
from forgelake.functions.payload import extract_fields, text_list
from forgelake.operators.grouping import summarize
from forgelake.plans.silver import Silver
from forgelake.plans.usage.tables import (
    CUSTOMIZATIONS,
    ENTERPRISES,
    MEMBERSHIPS,
    PERIODS,
    USERS,
)

USER_DAY_COLUMNS = ("user_usage_key", "report_day", "user_id", "user_login")
_USER_ACTIVITY = {
    "ai_credits_used": "ai_credits_used",
    "user_initiated_interaction_count": "interactions",
    "code_acceptance_activity_count": "acceptances",
}
_USER_TOTALS = {alias: f"sum({column})" for column, alias in _USER_ACTIVITY.items()}


def enterprise_adoption_daily(silver: Silver) -> DataFrame:
    """Aggregate daily dashboard metrics across enterprises. Weekly and monthly users are as reported for that day."""
    surfaces = (
        "cli",
        "assistant_app",
        "assistant_cloud_agent",
        "assistant_code_review",
        "vscode_agent",
    )
    totals = _daily_totals(
        silver,
        *(f"{period}_active_users" for period in PERIODS),
        "user_initiated_interaction_count",
        "code_generation_activity_count",
        "code_acceptance_activity_count",
        "loc_added_sum",
        "loc_deleted_sum",
        *(f"daily_active_{surface}_users" for surface in surfaces),
        "missing_client_telemetry_user_count",
        "below_usage_metrics_minimum_user_count",
        *(
            f"pull_requests_{action}{suffix}"
            for action in ("created", "reviewed")
            for suffix in ("", "_by_assistant")
        ),
    )
    return totals.selectExpr(
        "*",
        f"{percent('code_acceptance_activity_count', 'code_generation_activity_count')} AS acceptance_percent",
        f"{ratio('user_initiated_interaction_count', 'daily_active_users')} AS interactions_per_active_user",
    )


def agent_window_usage_daily(silver: Silver) -> DataFrame:
    """Sum daily users, sessions and messages for the editor's agent window. Users overlap with other surfaces."""
    active_user_columns = (f"{period}_active_vscode_agent_users" for period in PERIODS)
    return _daily_totals(
        silver,
        *active_user_columns,
        "vscode_agent_session_count",
        "vscode_agent_total_user_messages",
    )


def adoption_phase_daily(silver: Silver) -> DataFrame:
    """Aggregate users, credits and activity by day and adoption phase. Users with no phase form their own group."""
    phase_columns = ["ai_adoption_phase_number", "ai_adoption_phase"]
    users = silver.usage(USERS, *phase_columns, *_USER_ACTIVITY)
    return summarize(
        users, ["report_day", *phase_columns], users="count(*)", **_USER_TOTALS
    )


def team_usage_daily(silver: Silver) -> DataFrame:
    """Aggregate active users, credits and activity by day and team. A user in several teams counts fully in each."""
    user_key = ["enterprise_id", "user_id"]
    memberships = silver.usage(MEMBERSHIPS, *user_key, "organization_id", "team_slug")
    return summarize(
        memberships.join(
            silver.usage(USERS, *user_key, *_USER_ACTIVITY), ["report_day", *user_key]
        ),
        ["report_day", "organization_id", "team_slug"],
        active_users="count(DISTINCT user_id)",
        **_USER_TOTALS,
    )


def users_below_minimum_version(silver: Silver) -> DataFrame:
    """Return user-days with no client telemetry or with outdated components. A missing assessment alone is not flagged."""
    assessment_column = "usage_metrics_requirements_json"
    component_fields = (
        text_list("below_minimum_components", "unmet"),
        text_list("unknown_components", "unknown"),
    )
    assessments = extract_fields(
        user_days(silver, "client_telemetry_present", assessment_column),
        component_fields,
        source=assessment_column,
    )
    return assessments.filter(
        "NOT client_telemetry_present OR array_size(below_minimum_components) > 0"
    ).drop(assessment_column)


def user_customization_breadth(silver: Silver) -> DataFrame:
    """Return the distinct count of customizations used per user, day and type, or null where not reported."""
    return user_days(silver, *(f"distinct_{kind}_use_count" for kind in CUSTOMIZATIONS))


def user_days(silver: Silver, *columns: str) -> DataFrame:
    """Select ``USER_DAY_COLUMNS`` followed by the given columns from the daily user records."""
    return silver.usage(USERS, USERS.key, "user_id", "user_login", *columns).select(
        *USER_DAY_COLUMNS, *columns
    )


def _daily_totals(silver: Silver, *columns: str) -> DataFrame:
    aggregations = {column: f"sum({column})" for column in columns}
    return summarize(
        silver.usage(ENTERPRISES, *columns), ["report_day"], **aggregations
    )
