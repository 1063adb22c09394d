"""The end-to-end scheduled pipeline for webhook and audit data: merges, quality gates, derived tables and compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from forgelake.jobs import audit_silver, following, webhook_silver
from forgelake.plans.audit.events import IS_AUDIT
from forgelake.plans.webhooks.families import FAMILIES
from forgelake.runs import Run
from forgelake.session import concurrently
from forgelake.storage import upkeep
from forgelake.streaming.runner import process_available_batches
from forgelake.streaming.webhooks import ARRIVAL_MONTH
from forgelake.warehouse import Warehouse

ALL_TABLES = (following.HOURLY_VOLUME, *following.REFRESH_SPECS)

_SILVER_TABLES = (
    "events",
    "delivery_index",
    *(family.table for family in FAMILIES),
    "audit_events",
    "audit_event_copies",
)


def refresh_lakehouse(
    deliveries: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    paths: Mapping[str, str],
    tables: Sequence[str] = ALL_TABLES,
    max_small_files: int = upkeep.MAX_SMALL_FILES,
) -> None:
    """Process new files from both bronze streams, with one run per month, and refresh the derived ``tables``.

    ``paths`` provides the action classes folder. A conflict never retracts a stored event. Files are marked as processed
    only after all tables are written; if a quality gate fails, they stay pending and the derived tables are unchanged.
    """
    if unknown_tables := set(tables) - set(ALL_TABLES):
        raise ValueError(
            f"{min(unknown_tables)} is none of the derived tables: {', '.join(ALL_TABLES)}"
        )
    combined_stream = deliveries.selectExpr(
        "struct(*) AS delivery", f"{ARRIVAL_MONTH} AS month"
    ).unionByName(
        records.filter(IS_AUDIT).selectExpr(
            "struct(*) AS record", "trunc(normalized_at, 'month') AS month"
        ),
        allowMissingColumns=True,
    )

    def compact_table(name: str) -> None:
        if days := upkeep.find_fragmented_days(warehouse.table(name), max_small_files):
            upkeep.compact(warehouse.table(name), max_small_files, days=days)

    def process_batch(batch: DataFrame, run: Run) -> None:
        webhook_batch, audit_batch = (
            batch.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in ("delivery", "record")
        )
        concurrently(
            warehouse.spark,
            lambda: webhook_silver.load(webhook_batch, warehouse, run),
            lambda: audit_silver.load(audit_batch, warehouse, run, keep_stored=True),
        )
        following.refresh_derived_tables(
            warehouse,
            [name for name in tables if name != following.HOURLY_VOLUME],
            run,
            paths,
        )
        if following.HOURLY_VOLUME in tables:
            following.update_hourly_volume(webhook_batch, warehouse, run)
        concurrently(
            warehouse.spark,
            *(
                partial(compact_table, name)
                for name in (*_SILVER_TABLES, "webhook_receipts", *tables)
            ),
        )

    with warehouse.writer(webhook_silver.JOB), warehouse.writer(audit_silver.JOB):
        process_available_batches(combined_stream, checkpoint, process_batch, "month")
