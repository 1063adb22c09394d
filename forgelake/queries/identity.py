"""License and seat jobs and reports over an export."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgelake.jobs import identity
from forgelake.plans.identity import roster, seats
from forgelake.queries.workspace import EXPORTED_AT, new_warehouse
from forgelake.runs import Run
from forgelake.sources.exports import read_export


def identity_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete license roster snapshots and return each entry with its profile and license."""
    warehouse = new_warehouse(spark)
    identity.publish_rosters(
        read_export(spark, data_dir, "license_pages"), warehouse, Run.start()
    )
    return identity.read_licensed_users(warehouse)


def license_snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each roster snapshot can be published, or which type of page error blocks it."""
    return roster.snapshot_status(read_export(spark, data_dir, "license_pages")).select(
        *roster.SNAPSHOT_KEY, "status"
    )


def license_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchased, consumed and available seat counts for each complete snapshot."""
    return roster.license_utilization(read_export(spark, data_dir, "license_pages"))


def inactive_licensed_users(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Find licensed users with no audit activity in the 90 days before ``as_of``, ignoring sign-ins."""
    pages, records = (
        read_export(spark, data_dir, table)
        for table in ("license_pages", "audit_records")
    )
    return roster.inactive_licensed_users(pages, records, as_of)


def seat_changes_daily(
    spark: SparkSession, data_dir: str, idle_after: timedelta = seats.IDLE_AFTER
) -> DataFrame:
    """Publish complete seat snapshots and count added, removed and idle seats by organization and day."""
    warehouse = new_warehouse(spark)
    identity.publish_seats(read_export(spark, data_dir, "seat_snapshots"), warehouse)
    return seats.seat_changes_daily(warehouse.read("assistant_seats"), idle_after)
