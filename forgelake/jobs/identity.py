"""Snapshot jobs for license rosters and assistant seats. Each snapshot is published in full or not at all."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.days import Day, as_date
from forgelake.operators.joins import join_null_safe, filter_to_group_max
from forgelake.plans.identity import roster, seats
from forgelake.runs import Run
from forgelake.storage.staging import staging
from forgelake.storage.table import write_in_order
from forgelake.warehouse import Warehouse

JOB = "identity"


def publish_rosters(
    pages: DataFrame, warehouse: Warehouse, run: Run, snapshot_date: Day | None = None
) -> DataFrame:
    """Publish complete snapshots in ``pages``, optionally for one date, and return rejected ones with their status.

    A rerun replaces only the snapshots that it publishes. The manifest is committed last, so any
    snapshot it lists is present in all three tables.
    """
    if snapshot_date is not None:
        pages = pages.filter(col("snapshot_date") == as_date(snapshot_date))
    with warehouse.writer(JOB), staging(warehouse.spark) as stage:
        snapshots = stage(roster.snapshot_status(pages))
        summary = roster.license_summary(snapshots)
        entries = roster.roster_entries(pages, summary)
        outputs = {
            "identity_users": entries.select(*roster.USER_COLUMNS),
            "identity_licenses": entries.select(*roster.LICENSE_COLUMNS),
            "license_summary": summary,
            "identity_manifests": run.stamp(
                summary.select(*roster.SNAPSHOT_KEY, "user_count", "page_count"),
                "published_at",
            ),
        }
        published_keys = summary.select(*roster.SNAPSHOT_KEY)
        writes = {
            warehouse.run_log(JOB): partial(warehouse.record, JOB, run, snapshots)
        }
        for name, df in outputs.items():
            writes[warehouse.table(name)] = partial(
                warehouse.table(name).replace_keys, df, published_keys
            )
        write_in_order(writes)
    return (
        warehouse.recorded(JOB, run)
        .filter("status != 'published'")
        .select(*roster.SNAPSHOT_KEY, "status")
    )


def read_licensed_users(warehouse: Warehouse) -> DataFrame:
    """Return all published roster entries with their user profile and license columns."""
    licenses = warehouse.read("identity_licenses")
    license_columns = [
        column for column in roster.LICENSE_COLUMNS if column not in roster.USER_COLUMNS
    ]
    return warehouse.read("identity_users").join(
        licenses.select(*roster.ENTRY_KEY, *license_columns), list(roster.ENTRY_KEY)
    )


def publish_seats(seat_listings: DataFrame, warehouse: Warehouse) -> None:
    """Write the latest complete seat snapshot per organization and day, unless a newer one is already stored."""

    def merge_latest_snapshots(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        snapshot_keys = incoming.select("organization_id", "snapshot_at").distinct()
        unmatched = join_null_safe(
            existing, snapshot_keys, snapshot_keys.columns, "left_anti"
        )
        return filter_to_group_max(
            unmatched.unionByName(incoming), seats.SEAT_DAY_KEY, "snapshot_at"
        )

    warehouse.table("assistant_seats").combine(
        seats.daily_seats(seat_listings), merge_latest_snapshots
    )
