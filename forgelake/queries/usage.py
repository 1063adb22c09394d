"""Billing and usage jobs, tables and reports over an export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forgelake.jobs import collection, usage_silver
from forgelake.plans.usage import (
    adoption,
    billing,
    breakdowns,
    coverage,
    records,
    reviews,
    revisions,
    tables,
)
from forgelake.plans.usage.collection import task_status
from forgelake.queries.workspace import (
    RUN_METADATA_COLUMNS,
    new_checkpoint,
    new_warehouse,
    get_export_silver,
)
from forgelake.runs import Run
from forgelake.session import work_folder
from forgelake.sources.exports import read_export, stream_export
from forgelake.storage.collected import CollectedFolder
from forgelake.streaming import usage as streams
from forgelake.warehouse import Warehouse


def report_task_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule tasks for every observed collection date and return each task's download status."""
    downloads = read_export(spark, data_dir, "report_downloads")
    warehouse = new_warehouse(spark)
    collection.schedule(
        downloads.select("enterprise_slug", "collection_date").distinct(), warehouse
    )
    return task_status(warehouse.read("report_tasks"), downloads)


def billing_collect_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived billing responses into bronze and return one envelope per usage item."""
    item_columns = (
        "line_number",
        "organization_login",
        "user_login",
        "product",
        "sku",
        "model",
        "unit_type",
    )
    return _collect_envelopes(
        spark,
        data_dir,
        "billing",
        *item_columns,
        *tables.BILLED_AMOUNTS,
        "cost_center_id",
        "cost_center_name",
    )


def usage_collect_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloaded usage files into bronze and return one envelope per record."""
    account_columns = ("user_id", "user_login", "organization_id", "organization_login")
    scope_columns = ("repository_id", "repository_full_name", "team_id", "team_slug")
    return _collect_envelopes(
        spark,
        data_dir,
        "usage",
        "record_index",
        "record_id",
        *account_columns,
        *scope_columns,
    )


def usage_collect_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each usage task, with the location of its first malformed line."""
    return _manifests(spark, data_dir, "usage")


def billing_collect_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each billing task."""
    return _manifests(spark, data_dir, "billing").drop(
        "bad_file_index", "bad_line_number"
    )


def usage_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the usage job as a full load and return the key and lineage of each row in the five daily tables."""
    warehouse = new_warehouse(spark)
    usage_silver.load(_envelopes(spark, data_dir), warehouse, Run.start())
    return _stored_records(warehouse)


def usage_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the usage job incrementally, one batch per arrival week, and return each stored row's key and lineage."""
    warehouse = new_warehouse(spark)
    sources = (
        stream_export(spark, data_dir, f"{source}_envelopes")
        for source in tables.SOURCES
    )
    streams.load_silver(*sources, warehouse, new_checkpoint(spark))
    return _stored_records(warehouse)


def usage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of invalid billing and usage envelopes, by file and reason."""
    warehouse = new_warehouse(spark)
    usage_silver.quarantine_only(_envelopes(spark, data_dir), warehouse, Run.start())
    return warehouse.read("quarantined_records").drop(
        "landed_at", *RUN_METADATA_COLUMNS
    )


def usage_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines and files by report and reason."""
    return records.usage_quarantine_summary(usage_quarantine(spark, data_dir))


def silver_billing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of daily billing records, with exact amounts."""
    return _build_usage_table(spark, data_dir, tables.BILLING)


def silver_enterprise_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of daily enterprise usage."""
    return _build_usage_table(spark, data_dir, tables.ENTERPRISES)


def silver_user_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of daily user usage."""
    return _build_usage_table(spark, data_dir, tables.USERS)


def silver_repository_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of daily pull request and review metrics per repository."""
    return _build_usage_table(spark, data_dir, tables.REPOSITORIES)


def silver_team_memberships_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of daily team memberships."""
    return _build_usage_table(spark, data_dir, tables.MEMBERSHIPS)


def billing_consumption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed quantity and amount by day, organization, product and model."""
    return billing.billing_consumption_daily(get_export_silver(spark, data_dir))


def billing_latest_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing totals directly from each report's latest collection in bronze."""
    return billing.billing_latest_collection(
        read_export(spark, data_dir, "billing_envelopes")
    )


def usage_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data coverage for the latest collection of each usage report."""
    return coverage.usage_report_coverage(
        read_export(spark, data_dir, "usage_envelopes")
    )


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records added, omitted and changed in each collection of a billing or usage report."""
    return revisions.report_revisions(**_envelopes(spark, data_dir))


def usage_window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily user usage against the platform's rolling 28-day totals."""
    rolling_totals = read_export(spark, data_dir, "usage_windows")
    return coverage.usage_window_reconciliation(
        get_export_silver(spark, data_dir), rolling_totals
    )


def enterprise_adoption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily dashboard metrics for active users, activity, acceptance, product surfaces and telemetry health."""
    return adoption.enterprise_adoption_daily(get_export_silver(spark, data_dir))


def agent_window_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user, session and message counts for the editor's agent window."""
    return adoption.agent_window_usage_daily(get_export_silver(spark, data_dir))


def adoption_phase_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, credits and activity by day and adoption phase."""
    return adoption.adoption_phase_daily(get_export_silver(spark, data_dir))


def team_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active users, credits and activity by team and day."""
    return adoption.team_usage_daily(get_export_silver(spark, data_dir))


def users_below_minimum_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily user records with missing client telemetry or outdated components."""
    return adoption.users_below_minimum_version(get_export_silver(spark, data_dir))


def user_customization_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct customizations of each type used per user and day."""
    return adoption.user_customization_breadth(get_export_silver(spark, data_dir))


def client_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, sessions and tokens by day and client."""
    return breakdowns.client_traffic_daily(get_export_silver(spark, data_dir))


def client_model_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by client, model and selection mode."""
    return breakdowns.client_model_traffic(get_export_silver(spark, data_dir))


def client_field_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which the client breakdown is available for each enterprise."""
    return breakdowns.client_field_availability(get_export_silver(spark, data_dir))


def customization_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily interaction counts for each named customization."""
    return breakdowns.customization_interactions(get_export_silver(spark, data_dir))


def repository_pull_request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pull request metrics per repository, including assistant contributions."""
    return reviews.repository_pull_request_usage(get_export_silver(spark, data_dir))


def review_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported review stage durations per repository and day."""
    return reviews.review_stage_times(get_export_silver(spark, data_dir))


def code_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the assistant's review comments are addressed in each repository."""
    return reviews.code_review_outcomes(get_export_silver(spark, data_dir))


def user_client_usage(
    spark: SparkSession, data_dir: str, client: str = "termpal"
) -> DataFrame:
    """Return daily request and session counts per user for the given client."""
    return breakdowns.user_client_usage(get_export_silver(spark, data_dir), client)


def _envelopes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        source: read_export(spark, data_dir, f"{source}_envelopes")
        for source in tables.SOURCES
    }


def _collect_envelopes(
    spark: SparkSession, data_dir: str, source: str, *columns: str
) -> DataFrame:
    bronze = CollectedFolder(spark, work_folder(spark, "bronze"), source)
    collection.collect(
        read_export(spark, data_dir, "report_downloads"),
        bronze,
        new_warehouse(spark),
        Run.start(),
    )
    return bronze.read().selectExpr(
        "enterprise_slug",
        "collection_id",
        "report_type",
        *(
            f"date({column}) AS {column}"
            for column in ("report_day", "collection_date")
        ),
        "timestamp(collected_at) AS collected_at",
        *columns,
        "raw_payload",
    )


def _manifests(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    bronze = CollectedFolder(spark, work_folder(spark, "bronze"), source)
    collection.inspect(
        read_export(spark, data_dir, "report_downloads"), bronze, Run.start()
    )
    return bronze.manifests.read().drop(
        "source", "fingerprint", "output", "processing_run_id", "noted_at"
    )


def _build_usage_table(
    spark: SparkSession, data_dir: str, table: tables.UsageTable
) -> DataFrame:
    warehouse = new_warehouse(spark)
    usage_silver.load_table(
        read_export(spark, data_dir, f"{table.source}_envelopes"),
        warehouse,
        Run.start(),
        table,
    )
    return warehouse.read(table.name).drop(*RUN_METADATA_COLUMNS)


def _stored_records(warehouse: Warehouse) -> DataFrame:
    def read_lineage(table: tables.UsageTable) -> DataFrame:
        return warehouse.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS record_key",
            "report_day",
            *records.LINEAGE,
        )

    return reduce(DataFrame.union, map(read_lineage, tables.USAGE_TABLES))
