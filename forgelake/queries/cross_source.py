"""Tables and reports that combine webhook and audit events from an export."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forgelake.dashboards import build_dashboard_series
from forgelake.days import DayRange
from forgelake.jobs import monitoring, usage_silver, webhook_silver
from forgelake.jobs.audit_bronze import AuditBronze
from forgelake.operators.grouping import unpivot_measures, summarize
from forgelake.plans import correlation, dimensions, freshness
from forgelake.plans.audit.normalize import distinct_objects
from forgelake.plans.usage.tables import SOURCES
from forgelake.queries.workspace import (
    EXPORTED_AT,
    get_export_inputs,
    new_checkpoint,
    new_warehouse,
    get_export_silver,
    stored_as,
)
from forgelake.runs import Run
from forgelake.session import concurrently, work_folder
from forgelake.sources.exports import read_export, stream_export
from forgelake.streaming.lakehouse import refresh_lakehouse
from forgelake.warehouse import Warehouse

CHARTED_DAYS = DayRange.of("2026-06-26", "2026-09-23")

_GOLD_TABLES = (
    "event_activity_hourly",
    "repository_activity_daily",
    "actions_usage_daily",
    "pull_request_flow_daily",
    "security_alert_activity_daily",
    "audit_activity_hourly",
    "privileged_changes_daily",
    "repository_governance_daily",
    "git_activity_daily",
    "pr_audit_correlation_daily",
)
# A representative string column and a timestamp column for each entity table.
_ENTITY_COLUMNS = {
    "pull_requests_current": ("state", "updated_at"),
    "workflow_runs_current": ("status", "updated_at"),
    "dim_repository": ("repository_full_name", "last_observed_at"),
    "dim_actor": ("login", "last_observed_at"),
    "push_commits": ("message", "committed_at"),
    "workflow_job_labels": ("status", "event_at"),
    "issue_labels": ("label_name", "event_at"),
    "pull_request_reviewers": ("reviewer_login", "event_at"),
}


def audit_webhook_repository_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audit and webhook volume per repository."""
    records, deliveries = (
        read_export(spark, data_dir, table)
        for table in ("audit_records", "webhook_deliveries")
    )
    return correlation.audit_webhook_repository_activity(records, deliveries)


def privileged_changes_near_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return privileged changes per repository and day, with the pull requests merged within a day of them."""
    return correlation.privileged_changes_near_merges(
        get_export_silver(spark, data_dir)
    )


def pr_audit_correlation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table correlating branch rule and access changes with pull request merges."""
    action_classes = read_export(spark, data_dir, "action_classes")
    df = correlation.pr_audit_correlation_daily(
        get_export_silver(spark, data_dir), action_classes
    )
    return stored_as("pr_audit_correlation_daily", df)


def dim_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository dimension table."""
    return stored_as(
        "dim_repository", dimensions.dim_repository(get_export_silver(spark, data_dir))
    )


def dim_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actor dimension table."""
    return stored_as(
        "dim_actor", dimensions.dim_actor(get_export_silver(spark, data_dir))
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Report each source's latest delivery time and whether it meets its freshness SLO."""
    return freshness.source_freshness(
        {name: read_export(spark, data_dir, name) for name in freshness.SOURCES}, as_of
    )


def lakehouse_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline in monthly batches and return daily row counts, non-null counts and sums per gold measure."""
    warehouse = _build_refreshed_warehouse(spark, data_dir, _GOLD_TABLES)

    def unpivot_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        df = table.read().drop("business_id", "organization_id", "repository_id")
        labeled = df.selectExpr(
            "*", f"'{name}' AS table_name", f"{table.layout.day} AS gold_day"
        )
        return unpivot_measures(labeled, ["table_name", "gold_day"])

    return summarize(
        reduce(DataFrame.union, map(unpivot_table, _GOLD_TABLES)),
        ["table_name", "gold_day", "measure"],
        gold_rows="count(*)",
        filled_rows="count(value)",
        total="sum(value)",
    )


def entity_tables_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh state, dimension and child tables in monthly batches and return each row's key and selected columns."""
    warehouse = _build_refreshed_warehouse(spark, data_dir, tuple(_ENTITY_COLUMNS))

    def project_to_common_schema(name: str) -> DataFrame:
        df, (detail_column, time_column) = warehouse.read(name), _ENTITY_COLUMNS[name]
        key_sql = ", ".join(
            f"nvl(string({column}), '')" for column in warehouse.table(name).layout.key
        )
        delivery_expr, repository_expr, first_seen_expr = (
            f"{column if column in df.columns else 'NULL'} AS {column}"
            for column in ("delivery_id", "repository_id", "first_observed_at")
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"concat_ws('|', {key_sql}) AS row_key",
            delivery_expr,
            repository_expr,
            f"{detail_column} AS detail",
            f"{time_column} AS row_time",
            first_seen_expr,
        )

    return reduce(DataFrame.union, map(project_to_common_schema, _ENTITY_COLUMNS))


def dashboard_range_run(
    spark: SparkSession, data_dir: str, days: DayRange = CHARTED_DAYS
) -> DataFrame:
    """Build all time series for the four dashboards over a date range, using each report's own time column."""
    return build_dashboard_series(get_export_inputs(spark, data_dir), days)


def quarantine_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Load all sources and count their resolved, open and overdue quarantine entries by reason and day."""
    warehouse = new_warehouse(spark)
    run = Run.start()
    read_table = get_export_inputs(spark, data_dir).table
    audit_bronze = AuditBronze(
        warehouse, work_folder(spark, "bronze"), work_folder(spark, "refused")
    )
    concurrently(
        spark,
        lambda: webhook_silver.load(read_table("webhook_deliveries"), warehouse, run),
        lambda: audit_bronze.load(distinct_objects(read_table("audit_objects")), run),
        lambda: usage_silver.load(
            {source: read_table(f"{source}_envelopes") for source in SOURCES},
            warehouse,
            run,
        ),
    )
    return monitoring.check_backlog(
        warehouse, audit_bronze.quarantine_path, Run(run.id, as_of)
    )


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...]
) -> Warehouse:
    warehouse = new_warehouse(spark)
    streams = (
        stream_export(spark, data_dir, table)
        for table in ("webhook_deliveries", "audit_records")
    )
    refresh_lakehouse(
        *streams,
        warehouse,
        new_checkpoint(spark),
        get_export_inputs(spark, data_dir).paths,
        tables,
    )
    return warehouse
