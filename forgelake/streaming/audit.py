"""Audit streams: load objects into bronze, and bronze into canonical events, first copies and exchanges."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from forgelake.days import DayRange, collect_distinct_days
from forgelake.jobs import audit_silver, following
from forgelake.jobs.audit_bronze import AuditBronze
from forgelake.operators.joins import filter_by_keys
from forgelake.plans.audit import assistant, events
from forgelake.plans.audit.normalize import IS_AUDIT_OBJECT
from forgelake.runs import Run
from forgelake.storage.files import Folder
from forgelake.storage.staging import staging
from forgelake.storage.table import write_in_order
from forgelake.streaming.runner import process_available_batches
from forgelake.warehouse import Warehouse

DEDUP_WINDOW = timedelta(hours=24)

_NORMALIZATION_WEEK = "trunc(normalized_at, 'week')"


def normalize_objects(
    notifications: DataFrame, target: AuditBronze, checkpoint: str
) -> None:
    """Normalize audit objects as notifications arrive. Duplicate notifications are reprocessed; replayed batches are not."""
    process_available_batches(
        notifications.filter(IS_AUDIT_OBJECT), checkpoint, target.load
    )


def load_silver(
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    keep_stored: bool = False,
    classes_path: str | None = None,
) -> None:
    """Merge new bronze records into the canonical audit events, with one run per normalization week.

    With ``keep_stored``, a conflict flags the stored event instead of retracting it. If ``classes_path`` points to the
    action classes, each run also applies the key quality gate and refreshes the changed partitions of the audit gold tables.
    Those tables need a full refresh whenever the classes change.
    """

    def process_batch(batch: DataFrame, run: Run) -> None:
        audit_silver.load(batch, warehouse, run, keep_stored)
        if classes_path:
            following.refresh_derived_tables(
                warehouse, following.AUDIT_GOLD, run, {"action_classes": classes_path}
            )

    with warehouse.writer(audit_silver.JOB):
        process_available_batches(
            records.filter(events.IS_AUDIT),
            checkpoint,
            process_batch,
            _NORMALIZATION_WEEK,
        )


def merge_first_copies(
    records: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Deduplicate events, keeping the first copy permanently and flagging it if a conflicting payload arrives."""
    _aggregate_and_merge(
        warehouse,
        "audit_first_copies",
        events.to_deduplication_input(records),
        events.keep_first_copies,
        checkpoint,
    )


def pair_requests_with_responses(
    records: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Pair assistant requests with their responses. Unmatched requests and responses stay in the table without expiring."""
    _aggregate_and_merge(
        warehouse,
        "assistant_exchanges",
        assistant.as_exchanges(records),
        assistant.pair_sides,
        checkpoint,
    )


def deduplicate_records(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    dedup_window: timedelta = DEDUP_WINDOW,
) -> None:
    """Append records to a folder, dropping those whose id was already written within ``dedup_window`` of them.

    The output itself serves as the deduplication state, and a batch reads only the partitions within the window
    of its own days. ``dropDuplicatesWithinWatermark`` would also bound the state, but it silently drops records
    from late files and shuffles all duplicates of an id to one task.
    """
    output = Folder(records.sparkSession, output_path)
    window_days = timedelta(days=math.ceil(dedup_window / timedelta(days=1)))

    def append_deduplicated(batch: DataFrame, run: Run) -> None:
        new_records = events.deduplicate_batch(batch)
        if existing_partitions := set(output.children()):
            days = map(
                date.fromisoformat,
                collect_distinct_days(batch, "to_date(normalized_at)"),
            )
            window_partitions = {
                f"normalized_day={scan_day}"
                for day in days
                for scan_day in DayRange(day - window_days, day + window_days)
            }
            partition_paths = [
                f"{output.path}/{name}"
                for name in window_partitions & existing_partitions
            ]
            seen_records = batch.sparkSession.read.schema(batch.schema).parquet(
                *partition_paths
            )
            new_records = events.exclude_seen_within(
                new_records, seen_records, dedup_window
            )
        by_day = new_records.selectExpr(
            "*", "to_date(normalized_at) AS normalized_day"
        ).hint("rebalance", "normalized_day")
        by_day.write.parquet(output.path, mode="append", partitionBy="normalized_day")

    process_available_batches(records, checkpoint, append_deduplicated)


def _aggregate_and_merge(
    warehouse: Warehouse,
    table_name: str,
    rows: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    checkpoint: str,
) -> None:
    """Merge a stream into a table using a per-key ``aggregate_fn``, which must be order-independent and idempotent.

    The table's index is published first and records every partition a key has been in. Only those partitions are read.
    """
    table = warehouse.table(table_name)
    index = warehouse.table(f"{table_name}_index")
    key = table.layout.key
    day_column = table.layout.day
    timestamp_column = table.layout.day_of

    def merge_batch(batch: DataFrame, run: Run) -> None:
        with staging(warehouse.spark) as stage:
            aggregated = stage(aggregate_fn(batch))
            index_entries = (
                aggregated.limit(0)
                if table.is_empty()
                else stage(filter_by_keys(index.read(), aggregated, key))
            )
            lookup_keys = index_entries.selectExpr(
                *key, f"to_date({timestamp_column}) AS {day_column}"
            )
            if not table.is_empty():
                aggregated = stage(
                    aggregate_fn(
                        table.find(lookup_keys).drop(day_column).unionByName(aggregated)
                    )
                )
            write_in_order(
                {
                    index: lambda: index.append(
                        aggregated.select(*key, timestamp_column).subtract(
                            index_entries.select(*key, timestamp_column)
                        )
                    ),
                    table: lambda: table.replace_keys(aggregated, lookup_keys),
                }
            )

    with warehouse.writer(table_name):
        process_available_batches(rows, checkpoint, merge_batch)
