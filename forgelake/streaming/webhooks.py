"""Webhook streams: ingest requests into bronze, load silver and refresh gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forgelake.functions.times import PARTITION_DATE
from forgelake.jobs import following, webhook_silver
from forgelake.plans.webhooks import intake
from forgelake.runs import Run
from forgelake.session import concurrently
from forgelake.streaming.runner import process_available_batches
from forgelake.warehouse import Warehouse

ARRIVAL_MONTH = f"trunc({PARTITION_DATE}, 'month')"

_ARRIVAL_PARTITION_COLUMNS = ("year", "month", "day")


def ingest_requests(
    requests: DataFrame, bronze_path: str, errors_path: str, checkpoint: str
) -> None:
    """Append accepted requests to bronze and rejected ones to the error folder, each exactly once."""
    validated_requests = intake.validate_requests(requests)

    def write_stream(rows: DataFrame, path: str, checkpoint_name: str) -> None:
        writer = rows.hint(
            "rebalance", *_ARRIVAL_PARTITION_COLUMNS
        ).writeStream.partitionBy(*_ARRIVAL_PARTITION_COLUMNS)
        query = writer.trigger(availableNow=True).start(
            str(path), "parquet", checkpointLocation=f"{checkpoint}/{checkpoint_name}"
        )
        query.awaitTermination()

    concurrently(
        requests.sparkSession,
        lambda: write_stream(
            intake.accepted_deliveries(validated_requests), bronze_path, "accepted"
        ),
        lambda: write_stream(
            intake.rejected_requests(validated_requests), errors_path, "rejected"
        ),
    )


def load_silver(bronze: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Run the webhook job on new bronze files, with one run per arrival month."""
    with warehouse.writer(webhook_silver.JOB):
        process_available_batches(
            bronze,
            checkpoint,
            lambda batch, run: webhook_silver.load(batch, warehouse, run),
            ARRIVAL_MONTH,
        )


def load_and_refresh_gold(
    bronze: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    tables: Sequence[str] = following.WEBHOOK_GOLD,
) -> None:
    """Run the scheduled pipeline: :func:`load_silver`, the key quality gate, then a refresh of changed days in gold ``tables``.

    If the quality gate fails, the gold tables are unchanged and the files stay pending.
    """

    def process_batch(batch: DataFrame, run: Run) -> None:
        webhook_silver.load(batch, warehouse, run)
        following.refresh_derived_tables(warehouse, tables, run)

    with warehouse.writer(webhook_silver.JOB):
        process_available_batches(bronze, checkpoint, process_batch, ARRIVAL_MONTH)


def track_hourly_activity(
    bronze: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Update the hourly volume table, keeping distinct counts exact regardless of how late rows arrive."""
    with warehouse.writer(following.HOURLY_VOLUME):
        process_available_batches(
            bronze,
            checkpoint,
            lambda batch, run: following.update_hourly_volume(batch, warehouse, run),
        )
