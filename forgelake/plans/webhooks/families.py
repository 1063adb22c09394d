"""Registry of webhook event types with their families, event time fields and typed columns.

To promote another payload field to a column, add it here. The stored table gains the column on its next write.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from forgelake.functions.payload import (
    Field,
    bigint,
    boolean,
    integer,
    json_text,
    nest_fields,
    text,
    text_list,
    timestamp,
)
from forgelake.functions.text import first_matching_label, is_in


@dataclass(frozen=True)
class Family:
    """Definition of a typed table for the deliveries of a group of event types.

    A delivery must have a value at one of ``key_paths``. ``derived`` maps column names to SQL expressions over
    the delivery's columns.
    """

    table: str
    metric: str
    event_types: tuple[str, ...]
    key_paths: tuple[str, ...]
    fields: tuple[Field, ...]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def selector(self) -> str:
        """SQL predicate matching the deliveries that belong to this table."""
        return is_in("event_type", self.event_types)


WORKFLOW_RUNS = Family(
    table="actions_workflow_runs",
    metric="workflow_run_rows",
    event_types=("workflow_run",),
    key_paths=("workflow_run.id",),
    fields=nest_fields(
        "workflow_run",
        bigint("workflow_run_id", "id"),
        bigint("workflow_id"),
        text("workflow_name", "name"),
        text("display_title"),
        bigint("run_number"),
        integer("run_attempt"),
        text("workflow_event", "event"),
        text("status"),
        text("conclusion"),
        text("head_branch"),
        text("head_sha"),
        bigint("actor_id", "actor.id"),
        text("actor_login", "actor.login"),
        bigint("triggering_actor_id", "triggering_actor.id"),
        text("triggering_actor_login", "triggering_actor.login"),
        *map(timestamp, ("created_at", "run_started_at", "updated_at")),
    ),
)

WORKFLOW_JOBS = Family(
    table="actions_workflow_jobs",
    metric="workflow_job_rows",
    event_types=("workflow_job",),
    key_paths=("workflow_job.id",),
    fields=nest_fields(
        "workflow_job",
        bigint("workflow_job_id", "id"),
        bigint("workflow_run_id", "run_id"),
        text("workflow_name"),
        text("job_name", "name"),
        *map(text, ("status", "conclusion", "head_branch", "head_sha", "runner_name")),
        bigint("runner_group_id"),
        text("runner_group_name"),
        text_list("runner_labels", "labels"),
        *map(timestamp, ("created_at", "started_at", "completed_at")),
    ),
)

PUSHES = Family(
    table="push_events",
    metric="push_rows",
    event_types=("push",),
    key_paths=("ref",),
    fields=(
        text("ref"),
        text("before_sha", "before"),
        text("after_sha", "after"),
        text("base_ref"),
        *map(boolean, ("created", "deleted", "forced")),
        text("compare_url", "compare"),
        text("head_commit_sha", "head_commit.id"),
        timestamp("head_commit_timestamp", "head_commit.timestamp"),
        text("pusher_name", "pusher.name"),
        bigint("commit_count", "size"),
        bigint("distinct_commit_count", "distinct_size"),
    ),
)

PULL_REQUESTS = Family(
    table="pull_requests",
    metric="pull_request_rows",
    event_types=("pull_request", "pull_request_review", "pull_request_review_comment"),
    key_paths=("pull_request.id",),
    fields=nest_fields(
        "pull_request",
        bigint("pull_request_id", "id"),
        bigint("pull_request_number", "number"),
        text("title"),
        text("state"),
        *map(boolean, ("draft", "locked", "merged")),
        bigint("author_id", "user.id"),
        text("author_login", "user.login"),
        text("author_association"),
        text("base_ref", "base.ref"),
        text("head_ref", "head.ref"),
        text("head_sha", "head.sha"),
        text("merge_commit_sha"),
        *map(
            bigint,
            (
                "additions",
                "deletions",
                "changed_files",
                "commits",
                "comments",
                "review_comments",
            ),
        ),
        *map(timestamp, ("created_at", "updated_at", "closed_at", "merged_at")),
    ),
)

_ISSUE_ID = ("issue.id", "issue_id")
ISSUES = Family(
    table="issues",
    metric="issue_rows",
    event_types=("issues", "issue_comment", "issue_relates_to"),
    key_paths=_ISSUE_ID,
    fields=(
        bigint("issue_id", *_ISSUE_ID),
        *nest_fields(
            "issue",
            bigint("issue_number", "number"),
            *map(text, ("title", "state", "state_reason")),
            boolean("locked"),
            bigint("author_id", "user.id"),
            text("author_login", "user.login"),
            text("author_association"),
            bigint("issue_type_id", "type.id"),
            text("issue_type_name", "type.name"),
        ),
        bigint("related_issue_id"),
        json_text("issue_field_json", "issue_field"),
        json_text("issue_field_value_json", "issue_field_value"),
        json_text("changes_json", "changes"),
        *nest_fields(
            "issue",
            bigint("comments"),
            *map(timestamp, ("created_at", "updated_at", "closed_at")),
        ),
    ),
)

SECURITY_ALERTS = Family(
    table="security_alerts",
    metric="security_alert_rows",
    event_types=("code_scanning_alert", "dependabot_alert", "secret_scanning_alert"),
    key_paths=("alert.number",),
    derived={"alert_kind": "regexp_replace(event_type, '_alert$', '')"},
    fields=nest_fields(
        "alert",
        bigint("alert_number", "number"),
        text("state"),
        text(
            "severity",
            "security_advisory.severity",
            "rule.security_severity_level",
            "rule.severity",
        ),
        text("resolution", "resolution", "dismissed_reason"),
        text("resolution_comment", "resolution_comment", "dismissed_comment"),
        text("secret_type"),
        text("dependency_package", "dependency.package.name"),
        text("dependency_version_requirement", "dependency.version_requirement"),
        *map(
            timestamp,
            ("created_at", "updated_at", "resolved_at", "dismissed_at", "fixed_at"),
        ),
    ),
)

# Possible subjects of an administrative event, ordered from most to least specific.
_PEOPLE = ("member", "membership.user", "blocked_user")
_SUBJECT_ID = tuple(
    f"{subject}.id" for subject in (*_PEOPLE, "team", "repository", "organization")
)
_TYPES_BY_SUBJECT = {
    "user": ("member", "membership", "organization_block"),
    "team": ("team", "team_add"),
    "repository": ("repository", "repository_import"),
    "organization": ("organization",),
}
ORGANIZATION_ACTIVITY = Family(
    table="organization_activity",
    metric="organization_activity_rows",
    event_types=tuple(
        event_type for types in _TYPES_BY_SUBJECT.values() for event_type in types
    ),
    key_paths=_SUBJECT_ID,
    derived={
        "subject_type": first_matching_label(
            {
                subject: is_in("event_type", types)
                for subject, types in _TYPES_BY_SUBJECT.items()
            }
        )
    },
    fields=(
        bigint("subject_id", *_SUBJECT_ID),
        text(
            "subject_login",
            *(f"{subject}.login" for subject in (*_PEOPLE, "organization")),
        ),
        text("subject_name", "team.name", "repository.full_name", "organization.login"),
        text("membership_role", "membership.role"),
        text("team_privacy", "team.privacy"),
        text("subject_visibility", "repository.visibility"),
        json_text("changes_json", "changes"),
    ),
)

FAMILIES = (
    WORKFLOW_RUNS,
    WORKFLOW_JOBS,
    PUSHES,
    PULL_REQUESTS,
    ISSUES,
    SECURITY_ALERTS,
    ORGANIZATION_ACTIVITY,
)
HAS_FAMILY_TABLE = is_in(
    "event_type", [name for family in FAMILIES for name in family.event_types]
)

# Maps each event_family value to its event types. Unlisted types are retained under OTHER_FAMILY.
EVENT_FAMILIES = {
    "actions": (
        "workflow_run",
        "workflow_job",
        "check_run",
        "check_suite",
        "workflow_dispatch",
    ),
    "pushes": PUSHES.event_types,
    "pull_requests": PULL_REQUESTS.event_types,
    "issues": ISSUES.event_types,
    "security_alerts": SECURITY_ALERTS.event_types,
    "organization_activity": ORGANIZATION_ACTIVITY.event_types,
}
OTHER_FAMILY = "other"

# Payload paths of the event timestamp for each event type, in priority order.
TIME_PATHS = {
    ("workflow_run",): (
        "workflow_run.updated_at",
        "workflow_run.run_started_at",
        "workflow_run.created_at",
    ),
    ("workflow_job",): (
        "workflow_job.completed_at",
        "workflow_job.started_at",
        "workflow_job.created_at",
    ),
    ("check_run",): ("check_run.completed_at", "check_run.started_at"),
    ("check_suite",): ("check_suite.updated_at", "check_suite.created_at"),
    ("push",): ("head_commit.timestamp", "repository.pushed_at"),
    ("pull_request",): ("pull_request.updated_at", "pull_request.created_at"),
    ("pull_request_review",): (
        "review.submitted_at",
        "pull_request.updated_at",
        "pull_request.created_at",
    ),
    ("pull_request_review_comment",): (
        "comment.updated_at",
        "comment.created_at",
        "pull_request.updated_at",
    ),
    ("issues", "issue_relates_to"): ("issue.updated_at", "issue.created_at"),
    ("issue_comment",): (
        "comment.updated_at",
        "comment.created_at",
        "issue.updated_at",
    ),
    SECURITY_ALERTS.event_types: ("alert.updated_at", "alert.created_at"),
    ("release",): ("release.published_at", "release.created_at"),
}
OTHER_TIME_PATHS = ("updated_at", "created_at")


def family_fields(family: Family, *names: str) -> tuple[Field, ...]:
    """Look up a family's fields by name, so they can be read from the events table."""
    fields_by_name = {spec.name: spec for spec in family.fields}
    return tuple(fields_by_name[name] for name in names)


def cross_family_field(name: str) -> Field | None:
    """Build a field that extracts ``name`` using each family's paths and is null for other event types.

    Return None if no family defines the field.
    """
    specs_by_selector = {
        family.selector: spec
        for family in FAMILIES
        for spec in family.fields
        if spec.name == name
    }
    if not specs_by_selector:
        return None
    (field_type,) = {spec.kind for spec in specs_by_selector.values()}
    return field_type.by_case(
        name, {selector: spec.paths for selector, spec in specs_by_selector.items()}
    )
