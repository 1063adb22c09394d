"""Webhook jobs, tables and reports that run against an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.jobs import monitoring, webhook_silver
from forgelake.jobs import quality as gates
from forgelake.plans.webhooks import (
    actions,
    activity,
    batch,
    bronze_reports,
    children,
    discovery,
    families,
    issues,
    pull_requests,
    quality,
)
from forgelake.queries.workspace import (
    RUN_METADATA_COLUMNS,
    new_checkpoint,
    new_warehouse,
    get_export_silver,
    stored_as,
)
from forgelake.runs import Run
from forgelake.session import work_folder
from forgelake.sources.bronze import WEBHOOKS
from forgelake.sources.exports import read_export, stream_export
from forgelake.streaming import webhooks as streams
from forgelake.warehouse import StoredSilver


def webhook_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests into bronze, partitioned by arrival day, and return one row per accepted request."""
    lake_dir = work_folder(spark, "lake")
    requests_stream = stream_export(spark, data_dir, "webhook_requests")
    streams.ingest_requests(
        requests_stream,
        f"{lake_dir}/bronze",
        f"{lake_dir}/errors",
        new_checkpoint(spark),
    )
    return WEBHOOKS.read(spark, f"{lake_dir}/bronze").selectExpr(
        "id",
        "request_id",
        "received_at_epoch_ms",
        "event_type",
        "action",
        "repository.id AS repository_id",
        "repository.full_name AS repository_full_name",
        "sender.id AS sender_id",
        "sender.login AS sender_login",
        "raw_payload",
        "year",
        "month",
        "day",
    )


def webhook_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full webhook job once and return the events table, with one row per canonical delivery."""
    warehouse = new_warehouse(spark)
    webhook_silver.load(
        read_export(spark, data_dir, "webhook_deliveries"), warehouse, Run.start()
    )
    return warehouse.read("events").drop(
        "repository_archived", "sender_type", *RUN_METADATA_COLUMNS
    )


def webhook_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the webhook job incrementally, once per arrival month, and return the final row for each delivery ID."""
    warehouse = new_warehouse(spark)
    streams.load_silver(
        stream_export(spark, data_dir, "webhook_deliveries"),
        warehouse,
        new_checkpoint(spark),
    )
    return warehouse.read("events").select(
        "delivery_id",
        "event_type",
        "action",
        "event_family",
        "received_at",
        "event_at",
        "repository_id",
        "payload_sha256",
        "bronze_object_path",
    )


def webhook_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the webhook job incrementally and return row counts by outcome for each monthly run."""
    warehouse = new_warehouse(spark)
    streams.load_silver(
        stream_export(spark, data_dir, "webhook_deliveries"),
        warehouse,
        new_checkpoint(spark),
    )
    metrics_df = warehouse.recorded(webhook_silver.JOB).filter("source_rows > 0")
    return metrics_df.drop(
        "inserted_rows",
        "updated_rows",
        "unchanged_rows",
        "processing_run_id",
        "started_at",
    )


def webhook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of invalid or conflicting deliveries, each with its reason and source file."""
    warehouse = new_warehouse(spark)
    webhook_silver.quarantine_only(
        read_export(spark, data_dir, "webhook_deliveries"), warehouse, Run.start()
    )
    return warehouse.read("quarantined_events").drop(*RUN_METADATA_COLUMNS)


def webhook_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per reason, alongside the number of canonical deliveries."""
    return batch.webhook_quarantine_summary(
        webhook_quarantine(spark, data_dir), get_export_silver(spark, data_dir).events()
    )


def gold_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, quality gate and gold refresh, and return delivery counts per event day and family."""
    warehouse = new_warehouse(spark)
    bronze_stream = stream_export(spark, data_dir, "webhook_deliveries")
    streams.load_and_refresh_gold(
        bronze_stream, warehouse, new_checkpoint(spark), ["family_activity_daily"]
    )
    return warehouse.read("family_activity_daily")


def silver_workflow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of workflow run deliveries."""
    return _build_family_table(spark, data_dir, families.WORKFLOW_RUNS)


def silver_workflow_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of workflow job deliveries, including runner details."""
    return _build_family_table(spark, data_dir, families.WORKFLOW_JOBS)


def silver_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of push deliveries."""
    return _build_family_table(spark, data_dir, families.PUSHES)


def silver_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of pull request, review and review comment deliveries."""
    return _build_family_table(spark, data_dir, families.PULL_REQUESTS)


def silver_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of issue, comment and relation deliveries."""
    return _build_family_table(spark, data_dir, families.ISSUES)


def silver_security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of code, dependency and secret alert deliveries."""
    return _build_family_table(spark, data_dir, families.SECURITY_ALERTS)


def silver_organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of membership, team and repository administration deliveries."""
    return _build_family_table(spark, data_dir, families.ORGANIZATION_ACTIVITY)


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the child table of commits for each push."""
    df = children.push_commits(get_export_silver(spark, data_dir))
    return stored_as("push_commits", df).drop("event_at")


def workflow_job_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the child table of runner labels for each workflow job delivery."""
    df = children.workflow_job_labels(get_export_silver(spark, data_dir))
    return stored_as("workflow_job_labels", df)


def issue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the child table of issue labels as of each delivery."""
    df = children.issue_labels(get_export_silver(spark, data_dir))
    return stored_as("issue_labels", df)


def pull_request_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the child table of requested reviewers as of each pull request delivery."""
    df = children.pull_request_reviewers(get_export_silver(spark, data_dir))
    return stored_as("pull_request_reviewers", df)


def pull_requests_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each pull request's latest known state."""
    df = pull_requests.pull_requests_current(get_export_silver(spark, data_dir))
    return stored_as("pull_requests_current", df).drop("received_at")


def workflow_runs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each workflow run's latest known state."""
    df = actions.workflow_runs_current(get_export_silver(spark, data_dir))
    return stored_as("workflow_runs_current", df).drop("received_at")


def event_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streaming gold table of hourly volume, rejected deliveries and payload sizes."""
    warehouse = new_warehouse(spark)
    bronze_stream = stream_export(spark, data_dir, "webhook_deliveries")
    streams.track_hourly_activity(bronze_stream, warehouse, new_checkpoint(spark))
    return warehouse.read("event_activity_hourly")


def family_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, repositories and senders per event day and family, processing all of bronze in one run."""
    return activity.family_activity_daily(get_export_silver(spark, data_dir))


def repository_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily activity per repository."""
    df = activity.repository_activity_daily(get_export_silver(spark, data_dir))
    return stored_as("repository_activity_daily", df)


def actions_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily attempts, outcomes and job timings per workflow."""
    df = actions.actions_usage_daily(get_export_silver(spark, data_dir))
    return stored_as("actions_usage_daily", df)


def pull_request_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily pull request openings, reviews and merges, with time to review and merge."""
    df = pull_requests.pull_request_flow_daily(get_export_silver(spark, data_dir))
    return stored_as("pull_request_flow_daily", df)


def security_alert_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily security alert state transitions."""
    df = activity.security_alert_activity_daily(get_export_silver(spark, data_dir))
    return stored_as("security_alert_activity_daily", df)


def workflow_job_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workflow job deliveries into one row per job."""
    return actions.workflow_job_lifecycle(get_export_silver(spark, data_dir))


def workflow_attempts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed attempts per day and conclusion, and compute the success rate."""
    return actions.workflow_attempts_daily(get_export_silver(spark, data_dir))


def job_timing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily execution minutes, with duration and queue time percentiles."""
    return actions.job_timing_daily(get_export_silver(spark, data_dir))


def push_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes, commits and force pushes per day, repository and ref."""
    return activity.push_activity_daily(get_export_silver(spark, data_dir))


def push_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes and force pushes by the day they were received."""
    return activity.push_volume_daily(get_export_silver(spark, data_dir))


def security_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all security alert state transitions."""
    return activity.security_alert_transitions(get_export_silver(spark, data_dir))


def pull_request_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pull requests opened, merged and closed without merging per day."""
    return pull_requests.pull_request_activity_daily(get_export_silver(spark, data_dir))


def pull_request_actions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull request open and close deliveries per day and repository."""
    return pull_requests.pull_request_actions_daily(get_export_silver(spark, data_dir))


def pull_request_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time in hours from opening a pull request to first closing it."""
    return pull_requests.pull_request_time_to_close(get_export_silver(spark, data_dir))


def pull_request_size_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of commits and changed lines per pull request, by creation day."""
    return pull_requests.pull_request_size_cohorts(get_export_silver(spark, data_dir))


def time_to_merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-merge percentiles in hours, by merge day."""
    return pull_requests.time_to_merge_daily(get_export_silver(spark, data_dir))


def issue_relation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issues that are currently related, directly or transitively (connected components)."""
    return issues.issue_relation_groups(get_export_silver(spark, data_dir))


def issue_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to issue relations and custom fields."""
    return issues.issue_field_changes(get_export_silver(spark, data_dir))


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 repositories by delivery attempts."""
    return bronze_reports.top_repositories(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def largest_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 push rows by number of listed commits."""
    return bronze_reports.largest_pushes(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def workflow_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bronze workflow run events by repository, workflow, trigger and conclusion."""
    return bronze_reports.workflow_outcomes(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def webhook_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile volume, distinct IDs and payload sizes per event type and action."""
    return bronze_reports.webhook_bronze_profile(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate delivery IDs in bronze and report whether their payloads differ."""
    return bronze_reports.duplicate_deliveries(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def delivery_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivery attempt with its event type, repository and sender."""
    return bronze_reports.delivery_listing(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def deliveries_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery attempts per event type and action without reading payloads."""
    return bronze_reports.deliveries_by_action(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def pull_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pull request lifecycle events directly from bronze."""
    return bronze_reports.pull_request_events(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def workflow_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read workflow job events directly from bronze."""
    return bronze_reports.workflow_job_events(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def webhook_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts with processing outcomes for each arrival day."""
    return quality.webhook_count_reconciliation(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def webhook_receiver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests, load silver and reconcile daily row counts across all stages."""
    lake_dir = work_folder(spark, "lake")
    warehouse = new_warehouse(spark)
    bronze_dir = f"{lake_dir}/bronze"
    errors_dir = f"{lake_dir}/errors"
    streams.ingest_requests(
        stream_export(spark, data_dir, "webhook_requests"),
        bronze_dir,
        errors_dir,
        new_checkpoint(spark),
    )
    webhook_silver.run(warehouse, bronze_dir)
    requests_df = read_export(spark, data_dir, "webhook_requests")
    return monitoring.reconcile_webhooks(
        requests_df, errors_dir, bronze_dir, warehouse, Run.start()
    )


def webhook_payload_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path per event type, with its value types and null rate."""
    return discovery.webhook_payload_paths(
        read_export(spark, data_dir, "webhook_deliveries")
    )


def webhook_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the webhook tables, run the quality gate and return checked and failed row counts per rule and scope."""
    bronze_df = read_export(spark, data_dir, "webhook_deliveries")
    warehouse = new_warehouse(spark)
    webhook_silver.load(bronze_df, warehouse, Run.start())
    return gates.gate_webhooks(
        bronze_df, StoredSilver(warehouse), warehouse, Run.start()
    )


def _build_family_table(
    spark: SparkSession, data_dir: str, family: families.Family
) -> DataFrame:
    warehouse = new_warehouse(spark)
    webhook_silver.load_family(
        read_export(spark, data_dir, "webhook_deliveries"),
        warehouse,
        Run.start(),
        family,
    )
    return warehouse.read(family.table).drop(*RUN_METADATA_COLUMNS)
