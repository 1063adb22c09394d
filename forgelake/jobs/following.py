"""Incremental refresh of derived tables, reading only the silver partitions affected by a change.

Each source has a narrow index with one row for every record copy ever loaded. Each derived table stores its last
processed load as a watermark. The index rows for IDs loaded since then determine which days or keys to rebuild,
including those an event belonged to before it was overwritten, and which silver partitions to read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from forgelake.days import Day, expand_days, collect_distinct_days, days_predicate
from forgelake.functions.text import is_in
from forgelake.operators.joins import filter_by_keys
from forgelake.operators.recurring import RecurringKeys
from forgelake.operators.rules import check_unique, enforce_thresholds
from forgelake.plans import dimensions
from forgelake.plans.audit.bronze_reports import hourly_activity_from_lineage
from forgelake.plans.audit.governance import BASELINE_DAYS
from forgelake.plans.silver import Silver
from forgelake.plans.webhooks import volume
from forgelake.plans.webhooks.families import (
    ISSUES,
    PULL_REQUESTS,
    PUSHES,
    WORKFLOW_JOBS,
    WORKFLOW_RUNS,
    Family,
)
from forgelake.reports import Inputs
from forgelake.runs import Run
from forgelake.session import concurrently
from forgelake.storage.staging import Stage, staging
from forgelake.storage.table import segment_day
from forgelake.warehouse import StoredSilver, Warehouse

JOB = "derived_refresh"
HOURLY_VOLUME = "event_activity_hourly"


@dataclass(frozen=True)
class Source:
    """A silver ``table`` and its ``index``, whose ``folder_time`` column determines a record's partition in ``table``."""

    name: str
    table: str
    index: str
    key: str
    folder_time: str


WEBHOOKS = Source("webhook", "events", "delivery_index", "delivery_id", "received_at")
AUDIT = Source(
    "audit", "audit_events", "audit_event_copies", "event_key", "event_timestamp"
)


def refresh_derived_tables(
    warehouse: Warehouse,
    table_names: Sequence[str],
    run: Run,
    paths: Mapping[str, str] | None = None,
) -> None:
    """Validate keys, then refresh the given tables from :data:`REFRESH_SPECS`. The caller must block concurrent loads.

    ``paths`` provides the action classes directory, if needed. Changes from a load that stopped before its
    refresh are also picked up. If a key is missing or duplicated in the partitions written since the last refresh,
    ``QualityGateError`` is raised and no derived table is modified.
    """
    spark = warehouse.spark
    sources = [
        source
        for source in (WEBHOOKS, AUDIT)
        if any(source in REFRESH_SPECS[name][0] for name in table_names)
    ]
    watermarks = {
        name: warehouse.table(name).version().number
        for source in sources
        for name in (source.table, source.index)
    }
    with staging(spark, dense=True) as stage:

        def get_validated_changes(source: Source) -> DataFrame:
            stored_watermarks = [
                warehouse.table(name).version().marks
                for name in table_names
                if source in REFRESH_SPECS[name][0]
            ]
            changes = _changes(
                warehouse,
                source,
                min(marks.get(source.index, 0) for marks in stored_watermarks),
                stage,
            )
            _gate(
                warehouse,
                source,
                changes,
                min(marks.get(source.table, 0) for marks in stored_watermarks),
                run,
            )
            return changes

        changes = dict(
            zip(
                sources,
                concurrently(
                    spark,
                    *(partial(get_validated_changes, source) for source in sources),
                ),
            )
        )
        refresh = _Refresh(
            Inputs(spark, paths or {}, warehouse), changes, watermarks, stage
        )
        concurrently(
            spark,
            *(partial(REFRESH_SPECS[name][1], refresh, name) for name in table_names),
        )
    if watermark_values := ", ".join(
        f"('{source.name}', {watermarks[source.index]})" for source in sources
    ):
        warehouse.record(
            JOB,
            run,
            spark.sql(f"VALUES {watermark_values} AS covered(source, load_number)"),
        )


def update_hourly_volume(bronze: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Add a run's bronze rows to the hourly volume table. Retrying a run does not double count.

    A few columns of every row are stored in the receipts table. Only the groups affected by the run are recomputed.
    """
    receipts = warehouse.table("webhook_receipts")
    with warehouse.writer(HOURLY_VOLUME), staging(warehouse.spark, dense=True) as stage:
        facts = stage(volume.receipt_facts(bronze))
        if receipts.version().marks.get("last_run") != run.id:
            receipts.append(facts, {"last_run": run.id})
        groups = facts.selectExpr(
            *volume.HOURLY_KEY, "to_date(received_hour) AS received_day"
        ).distinct()
        warehouse.table(HOURLY_VOLUME).replace_keys(
            volume.event_activity_hourly(receipts.find(groups)), groups
        )


def _changes(
    warehouse: Warehouse, source: Source, last_processed_load: int, stage: Stage
) -> DataFrame:
    """Return all index rows for IDs loaded after ``last_processed_load``. Only previously seen IDs need a join."""
    index = warehouse.read(source.index).drop("payload_sha256")
    key = source.key
    new_rows = index.filter(f"load_number > {last_processed_load}")
    previous_rows = index.filter(
        f"load_number <= {last_processed_load} OR load_number IS NULL"
    )
    duplicate_keys = RecurringKeys(
        new_rows.select(key), stage, previous_rows.select(key)
    )
    return stage(
        new_rows.union(
            filter_by_keys(
                duplicate_keys.shared(previous_rows, key),
                duplicate_keys.shared(new_rows, key),
                [key],
            )
        )
    )


def _gate(
    warehouse: Warehouse,
    source: Source,
    changes: DataFrame,
    last_validated_version: int,
    run: Run,
) -> None:
    table = warehouse.table(source.table)
    rule = f"unique_{source.key}"
    log_name = f"{source.table}_gate"
    new_segments = set(table.version().segments) - set(
        table.version(last_validated_version).segments
    )
    days = [
        *map(segment_day, new_segments),
        *collect_distinct_days(changes, f"to_date({source.folder_time})"),
    ]
    warehouse.record(
        log_name, run, check_unique(table.read_days(days), rule, source.key)
    )
    enforce_thresholds(warehouse.recorded(log_name, run), {rule: 0.0})


class _Refresh:
    """State for one incremental refresh. Each public method is a refresh strategy that updates the table ``name``."""

    def __init__(
        self,
        inputs: Inputs,
        changes: Mapping[Source, DataFrame],
        marks: Mapping[str, int],
        stage: Stage,
    ):
        self._inputs = inputs
        self._warehouse = inputs.warehouse
        self._changes = changes
        self._marks = marks
        self._stage = stage

    def by_delivery_day(self, name: str) -> None:
        """Refresh a table in which each day depends only on the deliveries with that event date."""
        self._replace_days(
            name, self._report(name, self._delivery_folders), self._delivery_days
        )

    def by_subject_days(self, name: str, families: Sequence[Family]) -> None:
        """Refresh days from all deliveries for their pull requests, runs or jobs, as only the first or last counts."""
        days = collect_distinct_days(
            self._histories(self._changes[WEBHOOKS], families), "to_date(event_at)"
        )
        received_days = _received_days(
            self._histories(self._deliveries_on(days), families)
        )
        self._replace_days(name, self._report(name, received_days), days)

    def by_audit_day(self, name: str, days_back: int = 0) -> None:
        """Refresh a table in which each day depends on its audit events and a lookback window of ``days_back`` days."""
        days = expand_days(self._audit_days, after=days_back)
        self._replace_days(
            name, self._report(name, [], expand_days(days, before=days_back)), days
        )

    def by_audit_copies(self, name: str) -> None:
        """Refresh each changed day from the full lineage of every event that has a copy on that day."""
        lineage = self._warehouse.read(AUDIT.index)
        is_changed = days_predicate("event_timestamp", self._audit_days)
        affected_rows = lineage.filter(is_changed)
        other_rows = lineage.filter(f"({is_changed}) IS NOT TRUE")
        duplicate_keys = RecurringKeys(
            affected_rows.select(AUDIT.key), self._stage, other_rows.select(AUDIT.key)
        )
        activity = hourly_activity_from_lineage(
            duplicate_keys.shared(lineage, AUDIT.key),
            duplicate_keys.lone(affected_rows, AUDIT.key),
        )
        self._replace_days(name, activity, self._audit_days)

    def by_merges_nearby(self, name: str) -> None:
        """Refresh days from their audit events, the pull requests those reference, and merges within one day."""
        lineage = self._warehouse.read(AUDIT.index)
        pr_history = self._histories(self._changes[WEBHOOKS], [PULL_REQUESTS])
        merges = self._stage(
            pr_history.filter("merged_at IS NOT NULL").selectExpr(
                "subject_id pull_request_id", "merged_at"
            )
        )
        referencing_days = collect_distinct_days(
            lineage.join(merges, "pull_request_id", "left_semi"),
            "to_date(event_timestamp)",
        )
        days = expand_days(
            [
                *expand_days(collect_distinct_days(merges, "to_date(merged_at)"), 1, 1),
                *referencing_days,
                *self._audit_days,
            ]
        )

        nearby_merges = self._warehouse.read(WEBHOOKS.index).filter(
            days_predicate("merged_at", expand_days(days, 1, 1))
        )
        audit_rows = lineage.filter(days_predicate("event_timestamp", days))
        referenced_prs = audit_rows.selectExpr(
            f"'{PULL_REQUESTS.table}'", "pull_request_id"
        )
        received_days = _received_days(
            self._histories(
                nearby_merges.select("bin", "subject_id").union(referenced_prs),
                [PULL_REQUESTS],
            )
        )
        self._replace_days(name, self._report(name, received_days, days), days)

    def by_delivery(self, name: str, family: Family) -> None:
        """Refresh a table in which each row depends on a single delivery."""
        family_changes = self._changes[WEBHOOKS].filter(f"bin = '{family.table}'")
        updates = filter_by_keys(
            self._report(name, _received_days(family_changes)),
            family_changes,
            ["delivery_id"],
        )
        keys = family_changes.selectExpr(
            "delivery_id", "trunc(event_at, 'month') AS month"
        )
        self._warehouse.table(name).replace_keys(updates, keys, self._marks)

    def by_subject(self, name: str, family: Family) -> None:
        """Refresh a table in which each row depends on all deliveries for one pull request or workflow run."""
        table = self._warehouse.table(name)
        family_changes = self._changes[WEBHOOKS].filter(f"bin = '{family.table}'")
        keys = family_changes.select("subject_id").distinct().toDF(*table.layout.key)
        states = self._report(
            name, _received_days(self._histories(family_changes, [family]))
        )
        table.replace_keys(
            filter_by_keys(states, keys, keys.columns), keys, self._marks
        )

    def by_sightings(
        self,
        name: str,
        sightings_of: Callable[[Silver], DataFrame],
        fold: Callable[[DataFrame], DataFrame],
        key_in_deliveries: str,
    ) -> None:
        """Refresh dimension rows from all events that reference their IDs, recomputing only changed days' observations."""
        table = self._warehouse.table(name)
        observations_table = sightings_of.__name__
        days = expand_days([*self._delivery_days, *self._audit_days])
        silver = StoredSilver(
            self._warehouse, _received_days(self._deliveries_on(days)), days
        )
        self._replace_days(
            observations_table,
            dimensions.aggregate_daily_observations(sightings_of(silver)),
            days,
        )
        changed_ids = (
            self._changes[AUDIT]
            .select(*table.layout.key)
            .union(self._changes[WEBHOOKS].select(key_in_deliveries))
        )
        keys = self._stage(changed_ids.distinct())
        table.replace_keys(
            fold(
                filter_by_keys(
                    self._warehouse.read(observations_table), keys, keys.columns
                )
            ),
            keys,
            self._marks,
        )

    @cached_property
    def _delivery_days(self) -> list[str]:
        return collect_distinct_days(self._changes[WEBHOOKS], "to_date(event_at)")

    @cached_property
    def _delivery_folders(self) -> list[str]:
        return _received_days(self._deliveries_on(self._delivery_days))

    @cached_property
    def _audit_days(self) -> list[str]:
        return collect_distinct_days(self._changes[AUDIT], "to_date(event_timestamp)")

    def _deliveries_on(self, days: Sequence[Day]) -> DataFrame:
        return self._warehouse.read(WEBHOOKS.index, days).filter(
            days_predicate("event_at", days)
        )

    def _histories(
        self, deliveries: DataFrame, families: Sequence[Family]
    ) -> DataFrame:
        """Return all index rows for the pull requests, runs or jobs referenced by ``deliveries``."""
        has_subject = f"subject_id IS NOT NULL AND {is_in('bin', [family.table for family in families])}"
        subjects = deliveries.filter(has_subject).select("bin", "subject_id").distinct()
        return self._warehouse.read(WEBHOOKS.index).join(
            subjects, subjects.columns, "left_semi"
        )

    def _report(
        self, name: str, received_days: Sequence[Day], audit_days: Sequence[Day] = ()
    ) -> DataFrame:
        return self._inputs.report(
            name, StoredSilver(self._warehouse, received_days, audit_days)
        )

    def _replace_days(self, name: str, df: DataFrame, days: Sequence[Day]) -> None:
        table = self._warehouse.table(name)
        table.replace_days(
            df.filter(days_predicate(table.layout.day_of or table.layout.day, days)),
            days,
            self._marks,
        )


def _received_days(deliveries: DataFrame) -> list[str]:
    return collect_distinct_days(deliveries, "to_date(received_at)")


_REPOSITORIES = {
    "sightings_of": dimensions.repository_sightings,
    "fold": dimensions.fold_repositories,
}
_ACTORS = {"sightings_of": dimensions.actor_sightings, "fold": dimensions.fold_actors}

# Maps each derived table to its upstream sources and refresh strategy.
REFRESH_SPECS = {
    "family_activity_daily": ([WEBHOOKS], _Refresh.by_delivery_day),
    "repository_activity_daily": ([WEBHOOKS], _Refresh.by_delivery_day),
    "security_alert_activity_daily": ([WEBHOOKS], _Refresh.by_delivery_day),
    "actions_usage_daily": (
        [WEBHOOKS],
        partial(_Refresh.by_subject_days, families=[WORKFLOW_RUNS, WORKFLOW_JOBS]),
    ),
    "pull_request_flow_daily": (
        [WEBHOOKS],
        partial(_Refresh.by_subject_days, families=[PULL_REQUESTS]),
    ),
    "audit_activity_hourly": ([AUDIT], _Refresh.by_audit_copies),
    "privileged_changes_daily": ([AUDIT], _Refresh.by_audit_day),
    "repository_governance_daily": ([AUDIT], _Refresh.by_audit_day),
    "git_activity_daily": (
        [AUDIT],
        partial(_Refresh.by_audit_day, days_back=BASELINE_DAYS),
    ),
    "pr_audit_correlation_daily": ([WEBHOOKS, AUDIT], _Refresh.by_merges_nearby),
    "pull_requests_current": (
        [WEBHOOKS],
        partial(_Refresh.by_subject, family=PULL_REQUESTS),
    ),
    "workflow_runs_current": (
        [WEBHOOKS],
        partial(_Refresh.by_subject, family=WORKFLOW_RUNS),
    ),
    "dim_repository": (
        [WEBHOOKS, AUDIT],
        partial(
            _Refresh.by_sightings, **_REPOSITORIES, key_in_deliveries="repository_id"
        ),
    ),
    "dim_actor": (
        [WEBHOOKS, AUDIT],
        partial(_Refresh.by_sightings, **_ACTORS, key_in_deliveries="sender_id"),
    ),
    "push_commits": ([WEBHOOKS], partial(_Refresh.by_delivery, family=PUSHES)),
    "workflow_job_labels": (
        [WEBHOOKS],
        partial(_Refresh.by_delivery, family=WORKFLOW_JOBS),
    ),
    "issue_labels": ([WEBHOOKS], partial(_Refresh.by_delivery, family=ISSUES)),
    "pull_request_reviewers": (
        [WEBHOOKS],
        partial(_Refresh.by_delivery, family=PULL_REQUESTS),
    ),
}
GOLD = tuple(name for name in REFRESH_SPECS if name.endswith(("_daily", "_hourly")))
WEBHOOK_GOLD = tuple(name for name in GOLD if REFRESH_SPECS[name][0] == [WEBHOOKS])
AUDIT_GOLD = tuple(name for name in GOLD if REFRESH_SPECS[name][0] == [AUDIT])
