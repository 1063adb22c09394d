"""CLI commands: thin wrappers that translate path and date arguments into job calls."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forgelake.dashboards import build_dashboard_series
from forgelake.days import DayRange
from forgelake.jobs import (
    audit_silver,
    collection,
    gold,
    identity,
    monitoring,
    quality,
    usage_silver,
    webhook_silver,
)
from forgelake.jobs.audit_bronze import AuditBronze
from forgelake.plans.audit.normalize import distinct_objects
from forgelake.plans.audit.replay import DEFAULT_BATCH_SIZE, KeyRange
from forgelake.plans.freshness import source_freshness
from forgelake.queries.catalog import QUERIES
from forgelake.reports import REPORTS, Inputs
from forgelake.runs import Run
from forgelake.sources.audit_files import read_audit_files, stream_audit_files
from forgelake.sources.bronze import AUDIT, SEATS, WEBHOOK_REQUESTS, WEBHOOKS
from forgelake.sources.landed import read_report_archive, read_roster_archive
from forgelake.storage import upkeep
from forgelake.storage.collected import CollectedFolder
from forgelake.storage.table import Table
from forgelake.streaming import audit as audit_streams
from forgelake.streaming import usage as usage_streams
from forgelake.streaming import webhooks as webhook_streams
from forgelake.streaming.lakehouse import ALL_TABLES, refresh_lakehouse
from forgelake.warehouse import StoredSilver, Warehouse

COMMANDS: list[Callable[..., DataFrame | None]] = []
_MIB = 1024 * 1024


def _command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    COMMANDS.append(function)
    return function


@_command
def ingest_webhooks(
    spark: SparkSession, *, requests: str, bronze: str, errors: str, checkpoint: str
) -> None:
    """Ingest new receiver requests into webhook bronze, writing rejected ones to an error directory."""
    webhook_streams.ingest_requests(
        WEBHOOK_REQUESTS.stream(spark, requests), bronze, errors, checkpoint
    )


@_command
def load_webhooks(
    spark: SparkSession,
    *,
    bronze: str,
    warehouse: str,
    quarantine: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load all of webhook bronze into the events, family and quarantine tables."""
    return webhook_silver.run(Warehouse(spark, warehouse, quarantine), bronze, run_id)


@_command
def stream_webhooks(
    spark: SparkSession,
    *,
    bronze: str,
    warehouse: str,
    checkpoint: str,
    quarantine: str | None = None,
    max_files: int | None = None,
    refresh_gold: bool = False,
) -> None:
    """Load new webhook files; with --refresh-gold, also run the quality gate and refresh affected gold partitions."""
    job = (
        webhook_streams.load_and_refresh_gold
        if refresh_gold
        else webhook_streams.load_silver
    )
    job(
        WEBHOOKS.stream(spark, bronze, max_files),
        Warehouse(spark, warehouse, quarantine),
        checkpoint,
    )


@_command
def backfill_webhooks(
    spark: SparkSession,
    *,
    bronze: str,
    warehouse: str,
    start: str,
    end: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Backfill a range of arrival dates and report the outcome of each delivery."""
    return webhook_silver.backfill(
        Warehouse(spark, warehouse, quarantine), bronze, start, end
    )


@_command
def track_webhook_volume(
    spark: SparkSession, *, bronze: str, warehouse: str, checkpoint: str
) -> None:
    """Update the hourly webhook volume table."""
    webhook_streams.track_hourly_activity(
        WEBHOOKS.stream(spark, bronze), Warehouse(spark, warehouse), checkpoint
    )


@_command
def normalize_audit(
    spark: SparkSession,
    *,
    source: str,
    bronze: str,
    quarantine: str,
    warehouse: str,
    checkpoint: str | None = None,
) -> DataFrame | None:
    """Normalize all gzip audit files into bronze, or only new files when --checkpoint is set."""
    target = AuditBronze(Warehouse(spark, warehouse), bronze, quarantine)
    if not checkpoint:
        return target.run(source)
    audit_streams.normalize_objects(
        stream_audit_files(spark, source), target, checkpoint
    )
    return target.refuse_empty_files(source)


@_command
def replay_audit(
    spark: SparkSession,
    *,
    source: str,
    bronze: str,
    quarantine: str,
    warehouse: str,
    prefix: str = "",
    start_after: str | None = None,
    end_key: str | None = None,
    call_size: int = DEFAULT_BATCH_SIZE,
    calls: int | None = None,
    objects: Sequence[str] = (),
) -> DataFrame:
    """Replay normalization for a range of audit object keys, or for --objects given as KEY or KEY@VERSION."""
    target = AuditBronze(Warehouse(spark, warehouse), bronze, quarantine)
    notifications = read_audit_files(spark, source, below=prefix.rpartition("/")[0])
    if objects:
        object_versions = [
            (key, version or None)
            for key, _, version in (name.partition("@") for name in objects)
        ]
        return target.replay_listed(notifications, object_versions, Run.start())
    return target.replay_range(
        notifications,
        KeyRange(prefix, start_after, end_key),
        Run.start(),
        call_size,
        calls,
    )


@_command
def merge_audit(
    spark: SparkSession,
    *,
    bronze: str,
    warehouse: str,
    quarantine: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Merge audit bronze into the canonical events, optionally limited to a date range."""
    return audit_silver.run(Warehouse(spark, warehouse, quarantine), bronze, start, end)


@_command
def stream_audit(
    spark: SparkSession,
    *,
    bronze: str,
    warehouse: str,
    checkpoint: str,
    quarantine: str | None = None,
    max_files: int | None = None,
    action_classes: str | None = None,
    keep_stored: bool = False,
) -> None:
    """Incrementally merge audit bronze; with --action-classes, also refresh affected gold partitions.

    With --keep-stored, a stored event with a conflicting duplicate is flagged instead of retracted.
    """
    records = AUDIT.stream(spark, bronze, max_files)
    lake = Warehouse(spark, warehouse, quarantine)
    audit_streams.load_silver(records, lake, checkpoint, keep_stored, action_classes)


@_command
def stream_lakehouse(
    spark: SparkSession,
    *,
    webhooks: str,
    audit: str,
    action_classes: str,
    warehouse: str,
    checkpoint: str,
    quarantine: str | None = None,
    max_files: int | None = None,
    tables: Sequence[str] = ALL_TABLES,
) -> None:
    """Merge new webhook and audit files, run the quality gates, update derived --tables and compact small files."""
    streams = WEBHOOKS.stream(spark, webhooks, max_files), AUDIT.stream(
        spark, audit, max_files
    )
    lake = Warehouse(spark, warehouse, quarantine)
    refresh_lakehouse(
        *streams, lake, checkpoint, {"action_classes": action_classes}, tables
    )


@_command
def flag_audit_conflicts(
    spark: SparkSession, *, bronze: str, warehouse: str, checkpoint: str
) -> None:
    """Keep the first occurrence of each new audit event and flag events redelivered with a different payload."""
    audit_streams.merge_first_copies(
        AUDIT.stream(spark, bronze), Warehouse(spark, warehouse), checkpoint
    )


@_command
def pair_exchanges(
    spark: SparkSession, *, bronze: str, warehouse: str, checkpoint: str
) -> None:
    """Pair the assistant requests in new audit bronze with their responses."""
    audit_streams.pair_requests_with_responses(
        AUDIT.stream(spark, bronze), Warehouse(spark, warehouse), checkpoint
    )


@_command
def drop_audit_redeliveries(
    spark: SparkSession,
    *,
    bronze: str,
    target: str,
    checkpoint: str,
    horizon_hours: float = 24,
) -> None:
    """Deduplicate new audit bronze records within --horizon-hours and write them to the target directory."""
    audit_streams.deduplicate_records(
        AUDIT.stream(spark, bronze), target, checkpoint, timedelta(hours=horizon_hours)
    )


@_command
def export_audit(
    spark: SparkSession,
    *,
    warehouse: str,
    target: str,
    secret_file: str,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Export the canonical audit events with pseudonymized identities."""
    days = DayRange.optional(start, end)
    secret = _read_secret(secret_file)
    audit_silver.export_redacted(
        StoredSilver(Warehouse(spark, warehouse), days), target, secret, days
    )


@_command
def plan_collection(
    spark: SparkSession,
    *,
    warehouse: str,
    enterprises: Sequence[str],
    collection_date: str,
    billing_start: str | None = None,
    billing_end: str | None = None,
    usage_start: str | None = None,
    usage_end: str | None = None,
) -> DataFrame:
    """Write the billing and usage tasks for a collection date."""
    windows = (billing_start, billing_end), (usage_start, usage_end)
    return collection.plan(
        Warehouse(spark, warehouse), enterprises, collection_date, *windows
    )


@_command
def collect(
    spark: SparkSession,
    source: str,
    *,
    archive: str,
    bronze: str,
    warehouse: str,
    collection_date: str | None = None,
) -> DataFrame:
    """Convert archived billing or usage downloads to bronze envelopes, optionally for a single collection date."""
    downloads = read_report_archive(spark, archive, collection_date)
    folder = CollectedFolder(spark, bronze, source)
    return collection.collect(
        downloads, folder, Warehouse(spark, warehouse), Run.start()
    )


@_command
def load_usage(
    spark: SparkSession,
    *,
    billing: str,
    usage: str,
    warehouse: str,
    quarantine: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load all billing and usage envelopes into the five daily tables and quarantine."""
    return usage_silver.run(
        Warehouse(spark, warehouse, quarantine), billing, usage, run_id
    )


@_command
def stream_usage(
    spark: SparkSession,
    *,
    billing: str,
    usage: str,
    warehouse: str,
    checkpoint: str,
    quarantine: str | None = None,
) -> None:
    """Incrementally load newly published billing and usage files."""
    usage_streams.load_folders(
        billing, usage, Warehouse(spark, warehouse, quarantine), checkpoint
    )


@_command
def backfill_usage(
    spark: SparkSession,
    *,
    billing: str,
    usage: str,
    warehouse: str,
    start: str,
    end: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Backfill a range of report dates, for example to populate a new column."""
    return usage_silver.backfill(
        Warehouse(spark, warehouse, quarantine), billing, usage, start, end
    )


@_command
def publish_rosters(
    spark: SparkSession, *, pages: str, warehouse: str, snapshot_date: str | None = None
) -> DataFrame:
    """Publish complete licence rosters and list the incomplete ones."""
    roster_pages = read_roster_archive(spark, pages)
    return identity.publish_rosters(
        roster_pages, Warehouse(spark, warehouse), Run.start(), snapshot_date
    )


@_command
def publish_seats(spark: SparkSession, *, listings: str, warehouse: str) -> None:
    """Publish the complete seat listings."""
    identity.publish_seats(SEATS.read(spark, listings), Warehouse(spark, warehouse))


@_command
def refresh(
    spark: SparkSession,
    table: str,
    *,
    warehouse: str,
    inputs: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Rebuild a gold, dimension, state or child table. Pass additional --inputs as TABLE=PATH."""
    gold.refresh_table(
        Warehouse(spark, warehouse),
        table,
        _pairs(inputs),
        DayRange.optional(start, end),
    )


@_command
def gate(
    spark: SparkSession,
    source: str,
    *,
    bronze: str,
    warehouse: str,
    thresholds: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Run the webhooks or audit quality gate. Pass --thresholds as RULE=FRACTION of rows allowed to fail."""
    gates = {
        "webhooks": (WEBHOOKS, quality.gate_webhooks),
        "audit": (AUDIT, quality.gate_audit),
    }
    reader, run_gate = _resolve_choice(gates, source)
    lake = Warehouse(spark, warehouse)
    days = DayRange.optional(start, end)
    max_failure_rates = {rule: float(rate) for rule, rate in _pairs(thresholds).items()}
    return run_gate(
        reader.read(spark, bronze, days),
        StoredSilver(lake, days),
        lake,
        Run.start(),
        max_failure_rates,
    )


@_command
def freshness(
    spark: SparkSession, *, inputs: Sequence[str], as_of: str | None = None
) -> DataFrame:
    """Report the last delivery time and freshness status of each source. Pass --inputs as TABLE=PATH."""
    sources = Inputs(spark, _pairs(inputs))
    return source_freshness(
        {name: sources.table(name) for name in sources.paths}, _parse_timestamp(as_of)
    )


@_command
def check_layers(
    spark: SparkSession,
    *,
    webhooks: str,
    audit: str,
    warehouse: str,
    as_of: str | None = None,
) -> DataFrame:
    """Report how far silver and gold lag behind bronze for the webhook and audit sources."""
    bronze = WEBHOOKS.read(spark, webhooks), AUDIT.read(spark, audit)
    return monitoring.check_layer_freshness(
        *bronze,
        Warehouse(spark, warehouse),
        Run(Run.start().id, _parse_timestamp(as_of)),
    )


@_command
def check_backlog(
    spark: SparkSession,
    *,
    warehouse: str,
    refused_audit: str,
    quarantine: str | None = None,
    as_of: str | None = None,
    overdue_hours: float = 24,
) -> DataFrame:
    """Report the unresolved backlog of all quarantines and what is overdue (by default, after one business day)."""
    lake = Warehouse(spark, warehouse, quarantine)
    run = Run(Run.start().id, _parse_timestamp(as_of))
    return monitoring.check_backlog(
        lake, refused_audit, run, timedelta(hours=overdue_hours)
    )


@_command
def reconcile_webhooks(
    spark: SparkSession,
    *,
    requests: str,
    errors: str,
    bronze: str,
    warehouse: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Reconcile daily request counts across all stages from the receiver to silver."""
    requests_df = WEBHOOK_REQUESTS.read(spark, requests)
    lake = Warehouse(spark, warehouse, quarantine)
    return monitoring.reconcile_webhooks(requests_df, errors, bronze, lake, Run.start())


@_command
def reconcile_audit(
    spark: SparkSession,
    *,
    source: str,
    bronze: str,
    refused_audit: str,
    warehouse: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Reconcile each audit file's record counts across all stages up to silver, failing on a mismatch."""
    target = AuditBronze(Warehouse(spark, warehouse, quarantine), bronze, refused_audit)
    return monitoring.reconcile_audit(
        distinct_objects(read_audit_files(spark, source)), target, Run.start()
    )


@_command
def dashboards(
    spark: SparkSession,
    *,
    names: Sequence[str] = (),
    warehouse: str | None = None,
    inputs: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Build time series for the audit, workflows, code and assistant dashboards. Defaults to the last 90 days."""
    return build_dashboard_series(
        _inputs(spark, inputs, warehouse), DayRange.optional(start, end), names
    )


@_command
def report(
    spark: SparkSession,
    name: str,
    *,
    warehouse: str | None = None,
    quarantine: str | None = None,
    inputs: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
    client: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Run a report on the warehouse and --inputs given as TABLE=PATH. Dates filter on the report's own date column."""
    plan, _ = _resolve_choice(REPORTS, name)
    parameters = _select_required_options(
        plan, client=client, as_of=_parse_timestamp(as_of)
    )
    tables = _inputs(spark, inputs, warehouse, quarantine)
    days = DayRange.optional(start, end)
    return (
        tables.report_for(name, days, **parameters)
        if days
        else tables.report(name, **parameters)
    )


@_command
def sql(
    spark: SparkSession,
    statement: str,
    *,
    warehouse: str | None = None,
    quarantine: str | None = None,
    inputs: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Run Spark SQL on the warehouse tables and --inputs given as TABLE=PATH. Dates select the partitions to read."""
    return _inputs(
        spark, inputs, warehouse, quarantine, DayRange.optional(start, end)
    ).sql(statement)


@_command
def query(
    spark: SparkSession, name: str, *, data: str, secret_file: str | None = None
) -> DataFrame:
    """Run any job or report on a flat export containing one TABLE.parquet per input table."""
    query_fn = _resolve_choice(QUERIES, name)
    return query_fn(
        spark,
        data,
        **_select_required_options(
            query_fn, secret=secret_file and _read_secret(secret_file)
        ),
    )


@_command
def compact(
    spark: SparkSession,
    *,
    table: str,
    max_small_files: int = upkeep.MAX_SMALL_FILES,
    target_mib: int = upkeep.TARGET_FILE_BYTES // _MIB,
) -> DataFrame:
    """Compact date partitions with too many small files in the table at the given path."""
    return upkeep.compact(Table.open(spark, table), max_small_files, target_mib * _MIB)


@_command
def expire(
    spark: SparkSession, *, table: str, keep_days: float = upkeep.RETENTION.days
) -> DataFrame:
    """List a table's data directories; those in state 'expired' are safe to delete."""
    return upkeep.classify_segments_by_retention(
        Table.open(spark, table), timedelta(days=keep_days)
    )


def _resolve_choice[Choice](choices: dict[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise ValueError(f"{name} is none of {', '.join(sorted(choices))}")
    return choices[name]


def _select_required_options(function: Callable, **options) -> dict:
    """Return the options that ``function`` accepts, raising ``ValueError`` if any of them is None."""
    required = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(function).parameters
    }
    if missing := [name for name, value in required.items() if value is None]:
        raise ValueError(f"{function.__name__} needs a {missing[0]}")
    return required


def _inputs(
    spark: SparkSession,
    paths: Sequence[str],
    warehouse: str | None,
    quarantine: str | None = None,
    partition_range: DayRange | None = None,
) -> Inputs:
    lake = Warehouse(spark, warehouse, quarantine) if warehouse else None
    return Inputs(spark, _pairs(paths), lake, partition_range)


def _read_secret(path: str) -> str:
    """Read a secret from a file, since command-line arguments are exposed in process lists and logs."""
    return Path(path).read_text(encoding="utf-8").strip()


def _pairs(args: Sequence[str]) -> dict[str, str]:
    if malformed := [arg for arg in args if "=" not in arg]:
        raise ValueError(f"expected NAME=VALUE, not {malformed[0]}")
    return dict(arg.split("=", 1) for arg in args)


def _parse_timestamp(text: str | None) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Defaults to the current time."""
    timestamp = datetime.fromisoformat(text) if text else datetime.now(timezone.utc)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
