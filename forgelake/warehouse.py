"""Catalog of the tables that the jobs maintain: their names, keys, partitioning and locations."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelake.days import Day, DayRange, as_date
from forgelake.functions.payload import Field, extract_fields, resolve_fields, names
from forgelake.functions.text import is_in
from forgelake.plans.audit.events import COPY_ORDER
from forgelake.plans.identity.roster import ENTRY_KEY, SNAPSHOT_KEY
from forgelake.plans.identity.seats import SEAT_DAY_KEY
from forgelake.plans.usage.collection import TASK_KEY
from forgelake.plans.usage.tables import USAGE_TABLES, UsageTable
from forgelake.plans.webhooks.deliveries import CORE_COLUMNS
from forgelake.plans.webhooks.families import (
    FAMILIES,
    HAS_FAMILY_TABLE,
    Family,
    cross_family_field,
)
from forgelake.plans.webhooks.volume import HOURLY_KEY
from forgelake.runs import Run
from forgelake.session import configure
from forgelake.storage.lease import single_writer
from forgelake.storage.table import TableLayout, Table

QUARANTINE_TABLES = (
    "quarantined_events",
    "quarantined_records",
    "quarantined_audit_records",
)
DAILY_GOLD_TABLES = (
    "family_activity_daily",
    "repository_activity_daily",
    "actions_usage_daily",
    "pull_request_flow_daily",
    "security_alert_activity_daily",
    "privileged_changes_daily",
    "repository_governance_daily",
    "git_activity_daily",
    "pr_audit_correlation_daily",
)
# Keep input splits small: payloads decompress to 10x their stored size, and a partitioned write sorts each task's input.
_SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}
_RUN_LOG_LAYOUT = TableLayout(day="started_day", day_of="started_at")
_DELIVERY_LAYOUT = TableLayout(("delivery_id",), "received_day", "received_at")
_QUARANTINE_LAYOUT = TableLayout(("quarantine_id",), "quarantine_day", "quarantined_at")

PartitionFilter = DayRange | Collection[Day] | None


def _build_monthly_layout(timestamp_column: str, *key_columns: str) -> TableLayout:
    """Build a month-partitioned layout for low-volume tables, where daily partitions would produce small files."""
    return TableLayout(key_columns, "month", timestamp_column, monthly=True)


LAYOUTS = {
    # Silver
    "events": replace(_DELIVERY_LAYOUT, sorted_by="event_type"),
    **{family.table: _DELIVERY_LAYOUT for family in FAMILIES},
    "delivery_index": _build_monthly_layout("event_at"),
    **{
        table.name: TableLayout((table.key,), "report_day", key_fixes_day=True)
        for table in USAGE_TABLES
    },
    "audit_events": TableLayout(
        ("event_key",), "event_day", "event_at", sorted_by="action"
    ),
    "audit_event_copies": TableLayout(
        COPY_ORDER, "normalized_day", "normalized_at", key_fixes_day=True
    ),
    "audit_first_copies": TableLayout(("event_key",), "event_day", "event_at"),
    "audit_first_copies_index": _build_monthly_layout("event_at"),
    "assistant_exchanges": TableLayout(
        ("platform_request_id",), "first_seen_day", "first_seen_at"
    ),
    "assistant_exchanges_index": _build_monthly_layout("first_seen_at"),
    "webhook_receipts": TableLayout((), "received_day", "received_hour"),
    "quarantined_events": _QUARANTINE_LAYOUT,
    "quarantined_records": _QUARANTINE_LAYOUT,
    "quarantined_audit_records": TableLayout(
        ("quarantine_id",), "normalized_day", "normalized_at", key_fixes_day=True
    ),
    # Collections and snapshots
    "report_tasks": TableLayout(TASK_KEY, "collection_date", key_fixes_day=True),
    **dict.fromkeys(
        ("identity_users", "identity_licenses"),
        TableLayout(ENTRY_KEY, "snapshot_date", key_fixes_day=True),
    ),
    **dict.fromkeys(
        ("license_summary", "identity_manifests"),
        TableLayout(SNAPSHOT_KEY, "snapshot_date", key_fixes_day=True),
    ),
    "assistant_seats": TableLayout(SEAT_DAY_KEY, "snapshot_day", key_fixes_day=True),
    # Child tables, current state and dimensions
    "push_commits": _build_monthly_layout("event_at", "delivery_id", "commit_sha"),
    "workflow_job_labels": _build_monthly_layout("event_at", "delivery_id", "label"),
    "issue_labels": _build_monthly_layout(
        "event_at", "delivery_id", "label_id", "label_name"
    ),
    "pull_request_reviewers": _build_monthly_layout(
        "event_at", "delivery_id", "reviewer_id"
    ),
    "pull_requests_current": _build_monthly_layout("created_at", "pull_request_id"),
    "workflow_runs_current": _build_monthly_layout("created_at", "workflow_run_id"),
    "dim_repository": TableLayout(("repository_id",)),
    "dim_actor": TableLayout(("actor_id",)),
    **dict.fromkeys(
        ("repository_sightings", "actor_sightings"), TableLayout(day="event_day")
    ),
    # Gold
    **dict.fromkeys(DAILY_GOLD_TABLES, TableLayout(day="event_day")),
    "audit_activity_hourly": TableLayout(day="event_day", day_of="event_hour"),
    "event_activity_hourly": TableLayout(
        HOURLY_KEY, "received_day", "received_hour", key_fixes_day=True
    ),
}


class Warehouse:
    """The tables under ``path``. Quarantine tables may need stricter access, so they have their own location."""

    def __init__(
        self, spark: SparkSession, path: str, quarantine_path: str | None = None
    ):
        self.spark = configure(spark, _SMALL_SPLIT_CONFIG)
        self.path = str(path).rstrip("/")
        self.quarantine_path = str(quarantine_path or f"{self.path}/quarantine").rstrip(
            "/"
        )
        self._tables: dict[str, Table] = {}
        self._leases: dict[str, Callable[[], None]] = {}

    def table(self, name: str) -> Table:
        """Return a table defined in :data:`LAYOUTS`, whether or not it has been written yet."""
        if name not in self._tables:
            location = self.quarantine_path if name in QUARANTINE_TABLES else self.path
            self._tables[name] = Table(
                self.spark, f"{location}/{name}", LAYOUTS[name], self._check_leases
            )
        return self._tables[name]

    def read(self, name: str, days: PartitionFilter = None) -> DataFrame:
        """Read a table, or only the partitions covering ``days``, and drop the partition column if it is derived."""
        table = self.table(name)
        if days is not None and table.layout.day:
            df = table.read_days(
                as_date(day).replace(day=1) if table.layout.monthly else day
                for day in days
            )
        else:
            df = table.read()
        return df.drop(table.layout.day) if table.layout.day_of else df

    def run_log(self, job: str) -> Table:
        """Return the table that stores a job's per-run counts."""
        name = f"runs/{job}"
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.path}/{name}", _RUN_LOG_LAYOUT, self._check_leases
            )
        return self._tables[name]

    def record(self, job: str, run: Run, counts_df: DataFrame) -> None:
        """Write a run's counts to the run log, replacing any from an earlier attempt."""
        run_df = run.stamp(
            self.spark.range(1, numPartitions=1).drop("id"), "started_at"
        )
        keys_df = run_df.selectExpr("*", "to_date(started_at) AS started_day")
        self.run_log(job).replace_keys(run.stamp(counts_df, "started_at"), keys_df)

    def recorded(self, job: str, run: Run | None = None) -> DataFrame:
        """Read a job's counts from the run log, optionally filtered to a single run."""
        log_table = self.run_log(job)
        if run is None:
            return log_table.read().drop(_RUN_LOG_LAYOUT.day)
        matches_run = (col("processing_run_id") == run.id) & (
            col("started_at") == run.at
        )
        return (
            log_table.read_days([run.at.date()])
            .filter(matches_run)
            .drop(_RUN_LOG_LAYOUT.day)
        )

    @contextmanager
    def writer(self, group: str) -> Iterator[None]:
        """Hold an exclusive write lease on a group of tables. Reentrant: nested blocks share the outer lease."""
        if group in self._leases:
            yield
            return
        with single_writer(self.spark, self.path, group) as check_lease:
            self._leases[group] = check_lease
            try:
                yield
            finally:
                del self._leases[group]

    def _check_leases(self) -> None:
        for check_lease in list(self._leases.values()):
            check_lease()


def add_load_number(df: DataFrame, index: Table, run: Run) -> DataFrame:
    """Add the load time and the ``index`` version this load publishes, which derived tables use to track progress."""
    return df.withColumns(
        {"load_number": lit(index.version().number + 1), "loaded_at": lit(run.at)}
    )


class StoredSilver:
    """Reader for the persisted silver tables. If ``days`` is given, only those partitions are read.

    ``days`` refers to the received date for webhooks, the event date for audit, and the report date for usage.
    ``audit_days`` overrides it for audit events.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        days: PartitionFilter = None,
        audit_days: PartitionFilter = None,
    ):
        self._warehouse = warehouse
        self._days = days
        self._audit_days = days if audit_days is None else audit_days

    def events(self, *columns: Field | str, types: Sequence[str] = ()) -> DataFrame:
        return self._select("events", (*CORE_COLUMNS, *columns), "event_type", types)

    def family(
        self, family: Family, *columns: str, types: Sequence[str] = ()
    ) -> DataFrame:
        return self._select(
            family.table, (*CORE_COLUMNS, *columns), "event_type", types
        )

    def all_families(self, *columns: str) -> DataFrame:
        shared_columns = [
            column for column in columns if not cross_family_field(column)
        ]
        df = self.events(*shared_columns).filter(f"NOT {HAS_FAMILY_TABLE}")
        for family in FAMILIES:
            family_columns = names(resolve_fields(columns, family.fields))
            df = df.unionByName(
                self.family(family, *shared_columns, *family_columns),
                allowMissingColumns=True,
            )
        return df

    def audit_events(
        self, *columns: Field | str, actions: Sequence[str] = ()
    ) -> DataFrame:
        return self._select("audit_events", columns, "action", actions)

    def usage(self, table: UsageTable, *columns: str) -> DataFrame:
        return self._warehouse.read(table.name, self._days).select(
            "report_day", *columns
        )

    def _select(
        self,
        name: str,
        columns: Sequence[Field | str],
        filter_column: str,
        filter_values: Sequence[str],
    ) -> DataFrame:
        df = self._warehouse.read(
            name, self._audit_days if name == "audit_events" else self._days
        )
        if filter_values:
            df = df.filter(is_in(filter_column, filter_values))
        return extract_fields(df, resolve_fields(columns)).select(*names(columns))
