"""Child tables that explode a payload array into one row per element."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.payload import (
    bigint,
    boolean,
    explode_list,
    string_list,
    text,
    text_list,
    timestamp,
)
from forgelake.operators.grouping import earliest_by
from forgelake.plans.silver import Silver
from forgelake.plans.webhooks.families import (
    ISSUES,
    PULL_REQUESTS,
    PUSHES,
    WORKFLOW_JOBS,
    Family,
    family_fields,
)


def push_commits(silver: Silver) -> DataFrame:
    """Return the commits of each push, deduplicated by SHA and keeping the first occurrence."""
    pushes = _with_list(silver, PUSHES, "ref", "commits")
    fields = (
        text("commit_sha", "id"),
        text("message"),
        timestamp("committed_at", "timestamp"),
        boolean("is_distinct", "distinct"),
        text("author_login", "author.username"),
    )
    commits = explode_list(pushes, "elements", fields).filter("commit_sha IS NOT NULL")
    return earliest_by(commits, ["delivery_id", "commit_sha"], ["position"]).selectExpr(
        "delivery_id",
        "commit_sha",
        "position",
        "repository_id",
        "ref",
        "message",
        "committed_at",
        "is_distinct",
        "author_login",
        "event_at",
    )


def workflow_job_labels(silver: Silver) -> DataFrame:
    """Return the distinct runner labels of each workflow job delivery, without normalizing them."""
    fields = (
        *family_fields(WORKFLOW_JOBS, "workflow_job_id", "status"),
        string_list("labels", "workflow_job.labels"),
    )
    return silver.events(
        "repository_id", *fields, types=WORKFLOW_JOBS.event_types
    ).selectExpr(
        "delivery_id",
        "explode(array_distinct(labels)) AS label",
        "workflow_job_id",
        "repository_id",
        "status",
        "event_at",
    )


def issue_labels(silver: Silver) -> DataFrame:
    """Return the distinct labels on an issue as of each delivery."""
    issues = _with_list(silver, ISSUES, "issue_id", "issue.labels")
    return (
        explode_list(
            issues, "elements", [bigint("label_id", "id"), text("label_name", "name")]
        )
        .filter("label_id IS NOT NULL OR label_name IS NOT NULL")
        .selectExpr(
            "delivery_id",
            "label_id",
            "label_name",
            "issue_id",
            "repository_id",
            "event_at",
        )
        .distinct()
    )


def pull_request_reviewers(silver: Silver) -> DataFrame:
    """Return the requested reviewers of a pull request as of each delivery."""
    pull_requests = _with_list(
        silver, PULL_REQUESTS, "pull_request_id", "pull_request.requested_reviewers"
    )
    fields = (
        bigint("reviewer_id", "id"),
        text("reviewer_login", "login"),
        text("reviewer_type", "type"),
    )
    reviewers = explode_list(pull_requests, "elements", fields).filter(
        "reviewer_id IS NOT NULL"
    )
    return earliest_by(
        reviewers, ["delivery_id", "reviewer_id"], ["position"]
    ).selectExpr(
        "delivery_id",
        "reviewer_id",
        "reviewer_login",
        "reviewer_type",
        "pull_request_id",
        "repository_id",
        "event_at",
    )


def _with_list(
    silver: Silver, family: Family, parent_column: str, array_path: str
) -> DataFrame:
    """Return a family's deliveries with ``parent_column`` and the array at ``array_path`` as ``elements``."""
    fields = (*family_fields(family, parent_column), text_list("elements", array_path))
    return silver.events("repository_id", *fields, types=family.event_types)
