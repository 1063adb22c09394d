"""Registry of daily billing and usage tables: their report types, record keys and typed columns.

To promote another payload field to a column, add it here. The column is added to the stored table on
the next write; run a backfill to populate it for earlier days.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, replace

from forgelake.functions.measures import to_money
from forgelake.functions.payload import (
    Field,
    bigint,
    boolean,
    decimal,
    double,
    resolve_fields,
    integer,
    json_text,
    lower_text,
    nest_fields,
    text,
    timestamp,
)


@dataclass(frozen=True)
class UsageTable:
    """Definition of a typed table holding the latest records for one or more report types.

    The ``key`` column is a hash of ``key_parts``. Each entry in ``columns`` is either a payload field or a
    SQL expression over the validated envelope and those fields.
    """

    name: str
    source: str
    report_types: tuple[str, ...]
    key: str
    key_parts: tuple[str, ...]
    columns: tuple[Field | str, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        """The columns extracted from the payload."""
        return tuple(resolve_fields(self.columns))

    def narrowed_to(self, selected_columns: Collection[str]) -> UsageTable:
        """Return a copy with payload fields pruned to those selected or referenced by a SQL column."""
        sql_columns = [column for column in self.columns if isinstance(column, str)]
        required_names = {*selected_columns, *re.findall(r"\w+", " ".join(sql_columns))}
        return replace(
            self,
            columns=(
                *sql_columns,
                *(field for field in self.fields if field.name in required_names),
            ),
        )


# Customization types used in the reports' interaction breakdowns, mapped to their display names.
CUSTOMIZATIONS = {
    "skill": "Skills",
    "custom_agent": "Custom agents",
    "mcp": "MCP servers",
    "slash_cmd": "Slash commands",
    "plugin": "Plugins",
}
PERIODS = ("daily", "weekly", "monthly")

_ACTIVE_USERS = (
    "daily_active_users",
    "weekly_active_users",
    "monthly_active_users",
    "daily_active_assistant_cloud_agent_users",
    "weekly_active_assistant_cloud_agent_users",
    "monthly_active_assistant_cloud_agent_users",
    "daily_active_assistant_code_review_users",
    "weekly_active_assistant_code_review_users",
    "monthly_active_assistant_code_review_users",
    "daily_passive_assistant_code_review_users",
    "weekly_passive_assistant_code_review_users",
    "monthly_passive_assistant_code_review_users",
    "daily_active_cli_users",
    "weekly_active_cli_users",
    "monthly_active_cli_users",
    "daily_active_assistant_app_users",
    "weekly_active_assistant_app_users",
    "monthly_active_assistant_app_users",
    "daily_active_vscode_agent_users",
    "weekly_active_vscode_agent_users",
    "monthly_active_vscode_agent_users",
    "monthly_active_chat_users",
    "monthly_active_agent_users",
)
_ACTIVITY_FIELDS = (
    bigint("user_initiated_interaction_count"),
    bigint("code_generation_activity_count"),
    bigint("code_acceptance_activity_count"),
    *map(
        bigint,
        (
            "loc_suggested_to_add_sum",
            "loc_suggested_to_delete_sum",
            "loc_added_sum",
            "loc_deleted_sum",
        ),
    ),
)
_SURFACE_FIELDS = (
    *nest_fields(
        "totals_by_cli",
        bigint("cli_session_count", "session_count"),
        bigint("cli_request_count", "request_count"),
        bigint("cli_prompt_count", "prompt_count"),
        bigint("cli_output_tokens_sum", "token_usage.output_tokens_sum"),
        bigint("cli_prompt_tokens_sum", "token_usage.prompt_tokens_sum"),
        double("cli_avg_tokens_per_request", "token_usage.avg_tokens_per_request"),
    ),
    *nest_fields(
        "totals_by_assistant_app",
        bigint("assistant_app_session_count", "session_count"),
        bigint("assistant_app_request_count", "request_count"),
        bigint("assistant_app_prompt_count", "prompt_count"),
        bigint("assistant_app_output_tokens_sum", "token_usage.output_tokens_sum"),
        bigint("assistant_app_prompt_tokens_sum", "token_usage.prompt_tokens_sum"),
        double(
            "assistant_app_avg_tokens_per_request", "token_usage.avg_tokens_per_request"
        ),
    ),
    bigint("vscode_agent_session_count", "totals_by_vscode_agent.session_count"),
    bigint(
        "vscode_agent_total_user_messages", "totals_by_vscode_agent.total_user_messages"
    ),
)
_PULL_REQUEST_FIELDS = nest_fields(
    "pull_requests",
    bigint("pull_requests_created", "total_created"),
    bigint("pull_requests_reviewed", "total_reviewed"),
    bigint("pull_requests_merged", "total_merged"),
    double("median_minutes_to_merge"),
    bigint("pull_request_suggestions", "total_suggestions"),
    bigint("pull_request_applied_suggestions", "total_applied_suggestions"),
    bigint("pull_requests_created_by_assistant", "total_created_by_assistant"),
    bigint("pull_requests_reviewed_by_assistant", "total_reviewed_by_assistant"),
    bigint(
        "pull_requests_merged_created_by_assistant", "total_merged_created_by_assistant"
    ),
    bigint(
        "pull_requests_merged_reviewed_by_assistant",
        "total_merged_reviewed_by_assistant",
    ),
    double("median_minutes_to_merge_assistant_authored"),
    double("median_minutes_to_merge_assistant_reviewed"),
    bigint("assistant_suggestions", "total_assistant_suggestions"),
    bigint("assistant_applied_suggestions", "total_assistant_applied_suggestions"),
    json_text(
        "assistant_suggestions_by_comment_type_json",
        "assistant_suggestions_by_comment_type",
    ),
)
# Open-ended lists are stored as JSON so that new clients, models and keys don't require a schema change.
_BREAKDOWN_FIELDS = (
    json_text("totals_by_client_json", "totals_by_client"),
    json_text("totals_by_skill_json", "totals_by_skill"),
    json_text("totals_by_custom_agent_json", "totals_by_custom_agent"),
    json_text("totals_by_mcp_json", "totals_by_mcp"),
    json_text("totals_by_slash_cmd_json", "totals_by_slash_cmd"),
    json_text("totals_by_plugin_json", "totals_by_plugin"),
    json_text("totals_by_feature_json", "totals_by_feature"),
    json_text("totals_by_ide_json", "totals_by_ide"),
    json_text("totals_by_language_feature_json", "totals_by_language_feature"),
    json_text("totals_by_language_model_json", "totals_by_language_model"),
    json_text("totals_by_model_feature_json", "totals_by_model_feature"),
    json_text("totals_by_third_party_agent_json", "totals_by_3rd_party_agent"),
)

_BILLED_ITEM = (
    "organization_login",
    "user_login",
    "product",
    "sku",
    "model",
    "unit_type",
)
BILLED_AMOUNTS = (
    "price_per_unit",
    "gross_quantity",
    "gross_amount",
    "discount_quantity",
    "discount_amount",
    "net_quantity",
    "net_amount",
)

BILLING = UsageTable(
    name="billing_usage_daily",
    source="billing",
    report_types=("ai_credit", "premium_request"),
    key="billing_usage_key",
    key_parts=(
        "enterprise_slug",
        "report_type",
        "report_day",
        *_BILLED_ITEM,
        "cost_center_id",
    ),
    columns=(
        "report_type",
        "enterprise_slug",
        *_BILLED_ITEM,
        *(f"{to_money(amount)} AS {amount}" for amount in BILLED_AMOUNTS),
        "cost_center_id",
        "cost_center_name",
    ),
)

ENTERPRISES = UsageTable(
    name="enterprise_usage_daily",
    source="usage",
    report_types=("enterprise",),
    key="enterprise_usage_key",
    key_parts=("enterprise_id", "report_day"),
    columns=(
        "enterprise_slug",
        "enterprise_id",
        bigint("missing_client_telemetry_user_count"),
        bigint("below_usage_metrics_minimum_user_count"),
        *map(bigint, _ACTIVE_USERS),
        *_ACTIVITY_FIELDS,
        *_SURFACE_FIELDS,
        *_PULL_REQUEST_FIELDS,
        *_BREAKDOWN_FIELDS,
        json_text("totals_by_ai_adoption_phase_json", "totals_by_ai_adoption_phase"),
    ),
)

USERS = UsageTable(
    name="user_usage_daily",
    source="usage",
    report_types=("users",),
    key="user_usage_key",
    key_parts=("enterprise_id", "report_day", "user_id"),
    columns=(
        "enterprise_slug",
        "enterprise_id",
        "user_id",
        "user_login",
        decimal("ai_credits_used"),
        boolean("client_telemetry_present"),
        json_text("usage_metrics_requirements_json", "usage_metrics_requirements"),
        *map(
            bigint,
            (
                "distinct_skill_use_count",
                "distinct_custom_agent_use_count",
                "distinct_mcp_use_count",
            ),
        ),
        *map(bigint, ("distinct_slash_cmd_use_count", "distinct_plugin_use_count")),
        *_ACTIVITY_FIELDS,
        *map(boolean, ("used_agent", "used_chat", "used_cli", "used_vscode_agent")),
        *map(
            boolean,
            (
                "used_assistant_app",
                "used_assistant_cloud_agent",
                "used_assistant_coding_agent",
            ),
        ),
        *map(
            boolean,
            ("used_assistant_code_review_active", "used_assistant_code_review_passive"),
        ),
        *nest_fields(
            "ai_adoption_phase",
            integer("ai_adoption_phase_number", "phase_number"),
            text("ai_adoption_phase", "phase"),
            text("ai_adoption_phase_version", "version"),
        ),
        *_SURFACE_FIELDS,
        *nest_fields(
            "totals_by_cli.last_known_cli_version",
            text("last_known_cli_version", "cli_version"),
            timestamp("last_known_cli_version_sampled_at", "sampled_at"),
        ),
        *_BREAKDOWN_FIELDS,
    ),
)

REPOSITORIES = UsageTable(
    name="repository_usage_daily",
    source="usage",
    report_types=("repositories",),
    key="repository_usage_key",
    key_parts=("enterprise_id", "report_day", "repository_id"),
    columns=(
        "enterprise_slug",
        "enterprise_id",
        text("organization_id"),
        "repository_id",
        text("repository_owner", "repo_owner_name"),
        text("repository_name", "repo_name"),
        "concat_ws('/', repository_owner, repository_name) AS repository_full_name",
        lower_text("repository_visibility", "repo_visibility"),
        *_PULL_REQUEST_FIELDS,
        json_text("pull_request_review_times_json", "pull_request_review_times"),
        json_text("assistant_code_review_json", "assistant_code_review"),
        *nest_fields(
            "assistant_code_review",
            bigint("assistant_review_comments_evaluated", "total_comments_evaluated"),
            bigint("assistant_review_comments_addressed", "total_comments_addressed"),
            bigint(
                "assistant_review_merged_no_human_change_request",
                "total_merged_no_human_change_request_after_review",
            ),
        ),
    ),
)

MEMBERSHIPS = UsageTable(
    name="user_team_memberships_daily",
    source="usage",
    report_types=("user_teams",),
    key="user_team_membership_key",
    key_parts=("enterprise_id", "report_day", "user_id", "team_id"),
    columns=(
        "enterprise_slug",
        "enterprise_id",
        text("organization_id"),
        "user_id",
        "user_login",
        "team_id",
        "team_slug",
    ),
)

USAGE_TABLES = (BILLING, ENTERPRISES, USERS, REPOSITORIES, MEMBERSHIPS)
SOURCES = ("billing", "usage")


def get_source_tables(source: str) -> tuple[UsageTable, ...]:
    """Return the tables loaded from ``source``, which must be 'billing' or 'usage'."""
    if source not in SOURCES:
        raise ValueError(
            f"the source must be one of {', '.join(SOURCES)}, not {source!r}"
        )
    return tuple(table for table in USAGE_TABLES if table.source == source)


def report_types(source: str) -> tuple[str, ...]:
    """Return the report types that a source supports."""
    return tuple(
        report_type
        for table in get_source_tables(source)
        for report_type in table.report_types
    )
