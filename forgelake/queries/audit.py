"""Audit jobs, tables and reports over an export."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from forgelake.jobs import audit_bronze, audit_silver, monitoring, quality
from forgelake.jobs.audit_bronze import AuditBronze
from forgelake.operators.grouping import summarize
from forgelake.plans.audit import assistant, bronze_reports, events, governance, raw
from forgelake.plans.audit.normalize import distinct_objects
from forgelake.plans.audit.replay import DEFAULT_BATCH_SIZE, KeyRange
from forgelake.queries.workspace import (
    new_checkpoint,
    new_warehouse,
    get_export_silver,
    stored_as,
)
from forgelake.runs import Run
from forgelake.session import work_folder
from forgelake.sources.bronze import AUDIT, AUDIT_QUARANTINE
from forgelake.sources.exports import read_export, stream_export
from forgelake.streaming import audit as streams

REPLAYED_KEYS = KeyRange(prefix="2026/", start_after="2026/07/10", end_key="2026/08/21")


def audit_normalize_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct audit object version and return the bronze records."""
    bronze = _new_bronze(spark)
    bronze.load(
        distinct_objects(read_export(spark, data_dir, "audit_objects")), Run.start()
    )
    return AUDIT.read(spark, bronze.bronze_path).drop(
        "normalized_at", "year", "month", "day", "hour"
    )


def audit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct audit object version and return the quarantined objects and records."""
    bronze = _new_bronze(spark)
    bronze.load(
        distinct_objects(read_export(spark, data_dir, "audit_objects")), Run.start()
    )
    quarantined = AUDIT_QUARANTINE.read(spark, bronze.quarantine_path)
    return quarantined.drop("arrived_at", "quarantined_at", "year", "month", "day")


def audit_normalize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize audit objects from a notification stream and return object and record counts per arrival hour."""
    bronze = _new_bronze(spark)
    streams.normalize_objects(
        stream_export(spark, data_dir, "audit_objects"), bronze, new_checkpoint(spark)
    )
    run_metrics = bronze.warehouse.recorded(audit_bronze.JOB).drop(
        "processing_run_id", "started_at"
    )
    return summarize(
        run_metrics,
        ["arrival_hour"],
        **{metric: f"sum({metric})" for metric in run_metrics.columns[1:]},
    )


def audit_replay_range(
    spark: SparkSession,
    data_dir: str,
    keys: KeyRange = REPLAYED_KEYS,
    call_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Replay a key range through normalization and return the batch and record outcomes for each key."""
    return _new_bronze(spark).replay_range(
        read_export(spark, data_dir, "audit_objects"), keys, Run.start(), call_size
    )


def audit_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge audit bronze into silver, with lineage and quarantine, and return one canonical row per event."""
    warehouse = new_warehouse(spark)
    audit_silver.load(
        read_export(spark, data_dir, "audit_records"), warehouse, Run.start()
    )
    return warehouse.read("audit_events").select(*events.CORE_COLUMNS, "copies")


def audit_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge audit bronze in weekly batches, keeping each event's first stored row and flagging payload conflicts."""
    records = stream_export(spark, data_dir, "audit_records")
    warehouse = new_warehouse(spark)
    streams.load_silver(records, warehouse, new_checkpoint(spark), keep_stored=True)
    return warehouse.read("audit_events").select(
        *events.CORE_COLUMNS, "copies", "integrity_conflict"
    )


def audit_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load audit files through bronze into silver and reconcile record counts per source file."""
    objects = distinct_objects(read_export(spark, data_dir, "audit_objects"))
    bronze = _new_bronze(spark)
    bronze.load(objects, Run.start())
    audit_silver.run(bronze.warehouse, bronze.bronze_path)
    return monitoring.reconcile_audit(objects, bronze, Run.start())


def audit_event_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed copy of each audit event, with its source file and bronze row count."""
    return events.build_event_lineage(read_export(spark, data_dir, "audit_records"))


def audit_conflict_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed audit events, keeping the first copy of each and flagging it if a later payload differs."""
    warehouse = new_warehouse(spark)
    streams.merge_first_copies(
        stream_export(spark, data_dir, "audit_records"),
        warehouse,
        new_checkpoint(spark),
    )
    return warehouse.read("audit_first_copies").drop(
        "source_object_key", "source_record_index", "source_object_version"
    )


def audit_horizon_dedup_stream(
    spark: SparkSession, data_dir: str, horizon: timedelta = streams.DEDUP_WINDOW
) -> DataFrame:
    """Deduplicate the audit stream with bounded state and count how often each document ID was emitted."""
    records = stream_export(spark, data_dir, "audit_records")
    output_path = work_folder(spark, "passed")
    streams.deduplicate_records(records, output_path, new_checkpoint(spark), horizon)
    deduplicated = spark.read.schema(records.schema).parquet(output_path)
    return summarize(
        deduplicated,
        ["document_id"],
        first_normalized_at="min(normalized_at)",
        emitted="count(*)",
    )


def assistant_exchange_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed assistant requests to their responses and return each exchange with its latency."""
    warehouse = new_warehouse(spark)
    streams.pair_requests_with_responses(
        stream_export(spark, data_dir, "audit_records"),
        warehouse,
        new_checkpoint(spark),
    )
    return assistant.exchange_latencies(warehouse.read("assistant_exchanges"))


def audit_redacted_export(spark: SparkSession, data_dir: str, secret: str) -> DataFrame:
    """Export canonical events for general access, pseudonymizing identities with ``secret`` as the key."""
    export = audit_silver.export_redacted(
        get_export_silver(spark, data_dir), work_folder(spark, "export"), secret
    )
    return export.read().drop(export.layout.day)


def audit_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit quality gate and return checked and failed counts per rule and scope."""
    records = read_export(spark, data_dir, "audit_records")
    return quality.gate_audit(
        records, get_export_silver(spark, data_dir), new_warehouse(spark), Run.start()
    )


def audit_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of hourly audit activity, including duplicates, conflicts and ingestion lag."""
    df = bronze_reports.audit_activity_hourly(
        read_export(spark, data_dir, "audit_records")
    )
    return stored_as("audit_activity_hourly", df)


def privileged_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily privileged events per repository and risk category."""
    action_classes = read_export(spark, data_dir, "action_classes")
    df = governance.privileged_changes_daily(
        get_export_silver(spark, data_dir), action_classes
    )
    return stored_as("privileged_changes_daily", df)


def repository_governance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily governance changes per repository."""
    action_classes = read_export(spark, data_dir, "action_classes")
    df = governance.repository_governance_daily(
        get_export_silver(spark, data_dir), action_classes
    )
    return stored_as("repository_governance_daily", df)


def git_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table comparing daily clones, fetches and pushes with their trailing baseline."""
    df = governance.git_activity_daily(get_export_silver(spark, data_dir))
    return stored_as("git_activity_daily", df)


def audit_category_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bronze volume by event hour and category."""
    return bronze_reports.audit_category_hourly(
        read_export(spark, data_dir, "audit_records")
    )


def audit_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by ingestion date and operation type, with daily totals."""
    return bronze_reports.audit_volume_daily(
        read_export(spark, data_dir, "audit_records")
    )


def audit_top_categories_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events for the ten most frequent categories."""
    return bronze_reports.audit_top_categories_daily(
        read_export(spark, data_dir, "audit_records")
    )


def audit_latency_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-to-normalization latency per category, in seconds."""
    return bronze_reports.audit_latency_by_category(
        read_export(spark, data_dir, "audit_records")
    )


def audit_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of event-to-normalization latency, in minutes."""
    return bronze_reports.audit_delay_daily(
        read_export(spark, data_dir, "audit_records")
    )


def audit_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents delivered more than once and flag payload conflicts."""
    return bronze_reports.audit_duplicate_documents(
        read_export(spark, data_dir, "audit_records")
    )


def api_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audited API requests by method, route and status."""
    return bronze_reports.api_request_outcomes(
        read_export(spark, data_dir, "audit_records")
    )


def audit_source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze row counts, gaps and replays per source file."""
    return bronze_reports.audit_source_objects(
        read_export(spark, data_dir, "audit_records")
    )


def recent_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 normalized records, excluding addresses and payloads."""
    return bronze_reports.recent_audit_records(
        read_export(spark, data_dir, "audit_records")
    )


def raw_audit_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per action directly from the raw gzip files."""
    return raw.raw_audit_action_counts(read_export(spark, data_dir, "audit_objects"))


def recent_raw_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 events from the raw gzip files, with source file and line number."""
    return raw.recent_raw_audit_events(read_export(spark, data_dir, "audit_objects"))


def assistant_record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model, sizes and token counts of assistant requests and responses, excluding their content."""
    return assistant.assistant_record_metadata(
        read_export(spark, data_dir, "audit_records")
    )


def assistant_token_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate token usage of complete assistant responses by hour, endpoint and model."""
    return assistant.assistant_token_usage_hourly(
        read_export(spark, data_dir, "audit_records")
    )


def _new_bronze(spark: SparkSession) -> AuditBronze:
    return AuditBronze(
        new_warehouse(spark),
        work_folder(spark, "bronze"),
        work_folder(spark, "refused"),
    )
