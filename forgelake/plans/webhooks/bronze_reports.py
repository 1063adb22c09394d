"""Reports computed directly from the webhook bronze table, without validation or deduplication by delivery id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import percentiles
from forgelake.functions.payload import (
    extract_fields,
    list_length,
    names,
    nest_fields,
    text,
)
from forgelake.operators.grouping import summarize
from forgelake.plans.webhooks.families import (
    PULL_REQUESTS,
    WORKFLOW_JOBS,
    family_fields,
)

# Payloads above this size approach the common 1 MB record limit of delivery streams.
LARGE_PAYLOAD_BYTES = 900 * 1024
_ACTION_LABEL = "coalesce(nullif(action, ''), '(none)') AS action"


def delivery_listing(bronze: DataFrame) -> DataFrame:
    """List every delivery attempt with its event type, repository and sender. Does not read payloads."""
    return bronze.selectExpr(
        "id AS delivery_id",
        "event_type",
        "nullif(action, '') AS action",
        "repository.full_name AS repository",
        "sender.login AS sender",
    )


def deliveries_by_action(bronze: DataFrame) -> DataFrame:
    """Count delivery attempts per event type and action. Does not read payloads."""
    return summarize(bronze, ["event_type", _ACTION_LABEL], delivery_count="count(*)")


def webhook_bronze_profile(bronze: DataFrame) -> DataFrame:
    """Profile row counts, approximate distinct ids and payload sizes per event type and action."""
    payload_sizes = bronze.selectExpr(
        "event_type",
        _ACTION_LABEL,
        "nvl2(id, xxhash64(id), NULL) AS id_hash",
        "bigint(length(raw_payload)) AS chars",
        "bigint(octet_length(raw_payload)) AS bytes",
    )
    return summarize(
        payload_sizes,
        ["event_type", "action"],
        deliveries="count(*)",
        distinct_deliveries="hll_sketch_estimate(hll_sketch_agg(id_hash, 14))",
        average_payload_chars="avg(chars)",
        maximum_payload_chars="max(chars)",
        **percentiles(
            "bytes",
            median_payload_bytes=0.5,
            p95_payload_bytes=0.95,
            p99_payload_bytes=0.99,
        ),
        over_900_kib=f"count_if(bytes > {LARGE_PAYLOAD_BYTES})",
    )


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Return duplicate ids with their occurrence, payload version and file counts. Ids are not normalized."""
    payload_hashes = bronze.selectExpr(
        "id", "unhex(sha2(raw_payload, 256)) AS digest", "object_path"
    )
    return summarize(
        payload_hashes,
        ["id AS delivery_id"],
        occurrence_count="count(*)",
        payload_versions="count(DISTINCT digest)",
        files="count(DISTINCT object_path)",
    ).filter("occurrence_count > 1")


def top_repositories(bronze: DataFrame, count: int = 25) -> DataFrame:
    """Return the repositories with the most delivery attempts, breaking ties by name ascending."""
    totals = summarize(
        bronze.filter("repository.full_name IS NOT NULL"),
        ["repository.full_name AS repository"],
        delivery_count="count(*)",
        distinct_senders="count(DISTINCT sender.login)",
        pull_request_events="count_if(event_type = 'pull_request')",
        push_events="count_if(event_type = 'push')",
    )
    return totals.orderBy(
        ["delivery_count", "repository"], ascending=[False, True]
    ).limit(count)


def largest_pushes(bronze: DataFrame, count: int = 100) -> DataFrame:
    """Return the push rows that list the most commits, breaking ties by file path and row index ascending."""
    fields = (
        list_length("commits"),
        text("git_ref", "ref"),
        text("compare_url", "compare"),
    )
    pushes = extract_fields(bronze.filter("event_type = 'push'"), fields).selectExpr(
        "object_path",
        "row_index",
        "repository.full_name AS repository",
        "sender.login AS sender",
        "git_ref",
        "coalesce(commits, 0L) AS commit_count",
        "compare_url",
    )
    sort_columns = ["commit_count", "object_path", "row_index"]
    return (
        pushes.distinct()
        .orderBy(sort_columns, ascending=[False, True, True])
        .limit(count)
    )


def workflow_outcomes(bronze: DataFrame) -> DataFrame:
    """Count workflow run events in all lifecycle states by repository, workflow, trigger and conclusion."""
    fields = nest_fields(
        "workflow_run",
        text("workflow", "name"),
        text("trigger_event", "event"),
        text("conclusion"),
    )
    return summarize(
        extract_fields(bronze.filter("event_type = 'workflow_run'"), fields),
        [
            "repository.full_name AS repository",
            "workflow",
            "trigger_event",
            "coalesce(conclusion, '(in progress)') AS conclusion",
        ],
        run_events="count(*)",
    )


def pull_request_events(bronze: DataFrame) -> DataFrame:
    """Return pull request lifecycle events from bronze, for inspection before they are loaded into silver."""
    fields = (
        *family_fields(
            PULL_REQUESTS,
            "pull_request_number",
            "title",
            "created_at",
            "closed_at",
            "merged",
        ),
        text("url", "pull_request.html_url"),
    )
    return extract_fields(
        bronze.filter("event_type = 'pull_request'"), fields
    ).selectExpr(
        "id AS delivery_id",
        "repository.full_name AS repository",
        "action",
        "sender.login AS sender",
        *names(fields),
    )


def workflow_job_events(bronze: DataFrame) -> DataFrame:
    """Return workflow job events from bronze, for inspection before they are loaded into silver."""
    columns = (
        "created_at",
        "workflow_job_id",
        "workflow_run_id",
        "job_name",
        "status",
        "conclusion",
        "runner_labels",
    )
    fields = (
        text("organization_login", "organization.login"),
        *family_fields(WORKFLOW_JOBS, *columns),
    )
    return extract_fields(
        bronze.filter("event_type = 'workflow_job'"), fields
    ).selectExpr(
        "id AS delivery_id",
        "repository.id AS repository_id",
        "repository.full_name AS repository_full_name",
        "sender.id AS sender_id",
        "sender.login AS sender_login",
        "action",
        *names(fields),
    )
