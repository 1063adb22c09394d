"""Data lake monitoring: row count reconciliation, layer freshness and quarantine backlog age.

Each check writes its result to its own run log and logs a warning if an SLO is missed.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.jobs import audit_silver, following, webhook_silver
from forgelake.jobs.audit_bronze import AuditBronze
from forgelake.operators.grouping import latest_by
from forgelake.operators.joins import filter_by_keys
from forgelake.operators.rules import QualityGateError
from forgelake.plans import backlog, freshness, reconciliation
from forgelake.plans.audit.events import IS_AUDIT
from forgelake.runs import Run
from forgelake.sources.bronze import AUDIT, AUDIT_QUARANTINE, WEBHOOK_REQUESTS, WEBHOOKS
from forgelake.warehouse import Warehouse

_log = logging.getLogger(__name__)


def reconcile_webhooks(
    requests: DataFrame,
    errors_path: str,
    bronze_path: str,
    warehouse: Warehouse,
    run: Run,
) -> DataFrame:
    """Reconcile the receiver's daily requests against the events and quarantine tables."""
    result = reconciliation.webhook_receiver_reconciliation(
        requests,
        WEBHOOK_REQUESTS.read(warehouse.spark, errors_path),
        WEBHOOKS.read(warehouse.spark, bronze_path),
        *map(warehouse.read, ("events", "quarantined_events")),
    )
    return _report(
        result, warehouse, "webhook_reconciliation", run, missed="NOT balanced"
    )


def reconcile_audit(objects: DataFrame, bronze: AuditBronze, run: Run) -> DataFrame:
    """Reconcile each source file against silver. Raise ``QualityGateError`` on missing records or incomplete events."""
    warehouse = bronze.warehouse
    failure_condition = "NOT balanced OR incomplete_events > 0"
    result = reconciliation.audit_source_reconciliation(
        objects,
        AUDIT_QUARANTINE.read(warehouse.spark, bronze.quarantine_path),
        AUDIT.read(warehouse.spark, bronze.bronze_path),
        *map(
            warehouse.read,
            ("audit_events", "audit_event_copies", "quarantined_audit_records"),
        ),
    )
    stored_result = _report(
        result, warehouse, "audit_reconciliation", run, missed=failure_condition
    )
    if failed_row := stored_result.filter(failure_condition).first():
        raise QualityGateError(
            f"audit records are unaccounted for or incomplete, as in {failed_row['object_key']}"
        )
    return stored_result


def check_backlog(
    warehouse: Warehouse,
    audit_quarantine_path: str,
    run: Run,
    overdue_after: timedelta = backlog.OVERDUE_AFTER,
) -> DataFrame:
    """Report open and overdue entries in all quarantines as of the run time. Resolved entries are not deleted."""
    entries = warehouse.read("quarantined_events")
    result = backlog.quarantine_backlog(
        entries,
        filter_by_keys(warehouse.read("events"), entries, ["delivery_id"]),
        AUDIT_QUARANTINE.read(warehouse.spark, audit_quarantine_path),
        warehouse.read("quarantined_records"),
        run.at,
        overdue_after,
    )
    return _report(
        result, warehouse, "quarantine_backlog", run, missed="overdue_entries > 0"
    )


def check_layer_freshness(
    deliveries: DataFrame, audit_records: DataFrame, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Report silver and gold lag as of the run time, given the webhook and audit bronze rows."""
    webhook = following.WEBHOOKS
    audit = following.AUDIT
    refreshes = {
        source: _read_refresh_history(warehouse, source, run.at)
        for source in (webhook, audit)
    }

    def filter_to_gold_watermark(df: DataFrame, source: following.Source) -> DataFrame:
        return df.filter(
            col("load_number")
            <= refreshes[source].selectExpr("max(load_number)").scalar()
        )

    index = warehouse.read(webhook.index)
    audit_events = warehouse.read(audit.table)
    sources = {
        webhook.name: freshness.SourceLayers(
            landings=deliveries.select("object_modified_at"),
            loads=index.select("received_at", "loaded_at", "load_number"),
            silver_runs=warehouse.recorded(webhook_silver.JOB),
            silver_events=warehouse.read(webhook.table),
            gold_runs=refreshes[webhook],
            gold_events=latest_by(
                filter_to_gold_watermark(index, webhook), [webhook.key], ["load_number"]
            ),
        ),
        audit.name: freshness.SourceLayers(
            landings=audit_records.filter(IS_AUDIT).select("normalized_at"),
            loads=warehouse.read(audit.index).select(
                "normalized_at", "loaded_at", "load_number"
            ),
            silver_runs=warehouse.recorded(audit_silver.JOB),
            silver_events=audit_events,
            gold_runs=refreshes[audit],
            gold_events=filter_to_gold_watermark(audit_events, audit),
        ),
    }
    return _report(
        freshness.layer_freshness(sources, run.at),
        warehouse,
        "layer_freshness",
        run,
        missed="NOT fresh",
    )


def _read_refresh_history(
    warehouse: Warehouse, source: following.Source, as_of: datetime
) -> DataFrame:
    if warehouse.run_log(following.JOB).is_empty():
        return warehouse.spark.createDataFrame(
            [], "load_number int, started_at timestamp"
        )
    return warehouse.recorded(following.JOB).filter(
        (col("source") == source.name) & (col("started_at") <= as_of)
    )


def _report(
    result: DataFrame, warehouse: Warehouse, check_name: str, run: Run, missed: str
) -> DataFrame:
    warehouse.record(check_name, run, result)
    stored_result = warehouse.recorded(check_name, run).select(result.columns)
    if failed_count := stored_result.filter(missed).count():
        _log.warning(
            "%s missed its objective: %d rows of run %s have %s",
            check_name,
            failed_count,
            run.id,
            missed,
        )
    return stored_result
