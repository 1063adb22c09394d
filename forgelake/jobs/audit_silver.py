"""Audit silver job: deduplicate bronze records into one canonical row per event and export redacted events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.days import Day, DayRange, collect_distinct_days
from forgelake.operators.arranging import is_clustered_by_day, rebalance_by_day
from forgelake.operators.joins import filter_by_keys
from forgelake.operators.recurring import RecurringKeys
from forgelake.plans.audit import events as plans
from forgelake.plans.audit.redaction import redacted_events
from forgelake.plans.silver import Silver
from forgelake.runs import Run
from forgelake.sources.bronze import AUDIT
from forgelake.storage.staging import Stage, staging
from forgelake.storage.table import Table, write_in_order
from forgelake.warehouse import LAYOUTS, Warehouse, add_load_number

JOB = "audit_silver"

# Below this many rows per day in a partition, the output files are small enough to justify a shuffle.
_MIN_ROWS_PER_FILE = 1000


def run(
    warehouse: Warehouse,
    bronze_path: str,
    start: Day | None = None,
    end: Day | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge bronze records into silver, optionally filtered by normalization date, and return the run's counts."""
    records = AUDIT.read(warehouse.spark, bronze_path, DayRange.optional(start, end))
    return load(records, warehouse, Run.start(run_id))


def load(
    records: DataFrame, warehouse: Warehouse, run: Run, keep_stored: bool = False
) -> DataFrame:
    """Merge a batch of bronze records into silver and return the run's counts.

    Each event is resolved against all its copies so far, as tracked in the lineage table, so the resulting
    tables do not depend on batch boundaries or replays. An event is moved to quarantine if a different
    payload arrives with the same ID. With ``keep_stored``, an event that readers may have seen is never
    removed or replaced: the incoming record is quarantined and the existing event is flagged.

    IDs are looked up once in the lineage table, and only the matching day partitions of the events table are read.
    Most records have a new, unique ID and skip the aggregation and joins. If they are already clustered by day,
    they are not shuffled at all.
    """
    lineage = warehouse.table("audit_event_copies")
    events = warehouse.table("audit_events")
    quarantine = warehouse.table("quarantined_audit_records")
    with warehouse.writer(JOB), staging(warehouse.spark, dense=True) as stage:
        unique_records, other_records, duplicate_keys = _split_unique_records(
            records.filter(plans.IS_AUDIT), lineage, stage
        )
        other_copies = stage(
            add_load_number(
                plans.build_event_lineage(other_records, *plans.LINEAGE_ATTRIBUTES),
                lineage,
                run,
            )
        )
        unique_copies = add_load_number(
            plans.observed_copies_from_unique(
                unique_records, *plans.LINEAGE_ATTRIBUTES
            ),
            lineage,
            run,
        )
        new_copies = other_copies.unionByName(unique_copies)
        versions, unique_versions = (
            add_load_number(plans.event_versions(df), lineage, run).drop("loaded_at")
            for df in (other_records, unique_records)
        )
        copies, existing_events = other_copies, versions.limit(0)
        if not lineage.is_empty():
            existing_copies = stage(
                filter_by_keys(
                    duplicate_keys.shared(lineage.read(), "event_key"),
                    other_copies,
                    ["event_key"],
                )
            )
            copies = stage(
                plans.union_with_stored(other_copies, existing_copies, new_copies)
            )
            if not events.is_empty():
                lookup_keys = existing_copies.selectExpr(
                    "event_key", "to_date(event_timestamp) AS event_day"
                )
                candidates = duplicate_keys.shared(
                    events.read_days(collect_distinct_days(lookup_keys, "event_day")),
                    "event_key",
                )
                existing_events = stage(
                    filter_by_keys(candidates, lookup_keys, lookup_keys.columns)
                )
        copy_counts = plans.count_copies_per_event(copies)
        if keep_stored:
            resolved_events = plans.append_and_flag_conflicts(
                existing_events, versions, other_copies, copy_counts
            )
            quarantined = plans.quarantine_entries(other_copies, existing_events)
        else:
            resolved_events = plans.resolve_canonical_events(
                plans.union_with_stored(versions, existing_events, new_copies),
                copy_counts,
            )
            quarantined = plans.quarantine_entries(copies, existing_events.limit(0))
        unique_events = unique_versions.selectExpr(
            "*", "1L AS copies", "false AS integrity_conflict"
        )
        if is_clustered := is_clustered_by_day(
            unique_records, "normalized_at", _MIN_ROWS_PER_FILE
        ):
            new_lineage = rebalance_by_day(other_copies, "normalized_at").unionByName(
                unique_copies
            )
            new_events = _partition_by_event_day(resolved_events, unique_events)
        else:
            new_lineage, new_events = new_copies, resolved_events.unionByName(
                unique_events
            )
        conflict_flags = copy_counts.select("conflicting").union(
            unique_records.selectExpr("false")
        )
        replaced_keys = existing_events.selectExpr(
            "event_key", "to_date(event_at) AS event_day"
        )
        write_in_order(
            {
                lineage: lambda: lineage.upsert(new_lineage, by_day=is_clustered),
                quarantine: lambda: quarantine.upsert(
                    run.stamp(quarantined, "quarantined_at")
                ),
                events: lambda: events.replace_keys(
                    run.stamp(new_events, "merged_at"),
                    replaced_keys,
                    by_day=is_clustered,
                ),
                warehouse.run_log(JOB): lambda: warehouse.record(
                    JOB, run, plans.merge_counts(new_copies, conflict_flags)
                ),
            }
        )
    return warehouse.recorded(JOB, run)


def export_redacted(
    silver: Silver, path: str, secret: str, days: DayRange | None = None
) -> Table:
    """Export silver events to ``path`` with identities tokenized, overwriting the whole export or only ``days``."""
    redacted = redacted_events(silver, secret)
    export = Table(redacted.sparkSession, path, LAYOUTS["audit_events"])
    export.replace_days(
        redacted.filter(days.holds("event_at")) if days else redacted, days
    )
    return export


def _split_unique_records(
    records: DataFrame, lineage: Table, stage: Stage
) -> tuple[DataFrame, DataFrame, RecurringKeys]:
    """Return complete records with a new, unique ID, all other records, and IDs duplicated in the batch or lineage."""
    existing_keys = None if lineage.is_empty() else lineage.read().select("event_key")
    duplicate_keys = RecurringKeys(records.select("document_id"), stage, existing_keys)
    unique_records = duplicate_keys.lone(records, "document_id")
    other_records = stage(
        duplicate_keys.shared(records, "document_id").union(
            unique_records.filter(f"NOT ({plans.IS_COMPLETE})")
        )
    )
    return unique_records.filter(plans.IS_COMPLETE), other_records, duplicate_keys


def _partition_by_event_day(
    resolved_events: DataFrame, unique_events: DataFrame
) -> DataFrame:
    """Partition by event day. ``unique_events`` is clustered by normalization day, so only its late rows shuffle."""
    is_same_day = "(to_date(event_at) <=> to_date(normalized_at))"
    to_rebalance = resolved_events.unionByName(
        unique_events.filter(f"NOT {is_same_day}")
    )
    return rebalance_by_day(to_rebalance, "event_at").unionByName(
        unique_events.filter(is_same_day)
    )
