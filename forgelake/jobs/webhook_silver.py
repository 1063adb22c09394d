"""Webhook silver job: load bronze deliveries into the events, event family and quarantine tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forgelake.days import Day, DayRange
from forgelake.operators.recurring import RecurringKeys
from forgelake.plans.webhooks import batch as plans
from forgelake.plans.webhooks.batch import Batch
from forgelake.plans.webhooks.deliveries import (
    get_delivery_ids_by_type,
    split_duplicate_candidates,
    filter_by_ids,
)
from forgelake.plans.webhooks.families import FAMILIES, Family
from forgelake.runs import Run
from forgelake.sources.bronze import WEBHOOKS
from forgelake.storage.staging import Stage, materialize, staging
from forgelake.storage.table import Table, write_in_order
from forgelake.warehouse import Warehouse, add_load_number

JOB = "webhook_silver"


def run(warehouse: Warehouse, bronze_path: str, run_id: str | None = None) -> DataFrame:
    """Load an entire bronze directory in one run and return the run's counts. The directory may be empty."""
    return load(
        WEBHOOKS.read(warehouse.spark, bronze_path), warehouse, Run.start(run_id)
    )


def backfill(
    warehouse: Warehouse,
    bronze_path: str,
    start: Day,
    end: Day,
    run_id: str | None = None,
) -> DataFrame:
    """Reload a range of arrival-date partitions and return the outcome of each delivery.

    Does not use a checkpoint, so the incremental load's progress is unaffected.
    """
    bronze = WEBHOOKS.read(warehouse.spark, bronze_path, DayRange.of(start, end))
    return reload(bronze, warehouse, Run.start(run_id))


def load(bronze: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    """Load a batch of bronze rows in one run and return the run's counts."""
    with warehouse.writer(JOB), staging(warehouse.spark, dense=True) as stage:
        _store(bronze, warehouse, run, stage)
    return warehouse.recorded(JOB, run)


def reload(bronze: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    """Like :func:`load`, but return each delivery's outcome and the version stored after the load."""
    with warehouse.writer(JOB), staging(warehouse.spark, dense=True) as stage:
        return materialize(_store(bronze, warehouse, run, stage).outcomes())


def load_family(
    bronze: DataFrame, warehouse: Warehouse, run: Run, family: Family
) -> None:
    """Load one event family's deliveries into its table and the events table ahead of a full load.

    Payloads of other event types are only minimally parsed. No rows are quarantined and no counts are recorded.
    """
    with warehouse.writer(JOB), staging(warehouse.spark, dense=True) as stage:
        family_rows = filter_by_ids(
            bronze, stage(get_delivery_ids_by_type(bronze, family.event_types))
        )
        classified = plans.classify_and_deduplicate(
            *split_duplicate_candidates(family_rows, stage), by_day=True
        ).filter(f"bin = '{family.table}'")
        write_in_order(
            _plan_delivery_writes(
                _classify_batch(classified, warehouse, run, stage),
                warehouse,
                run,
                [family],
            )
        )


def quarantine_only(bronze: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Validate bronze rows ahead of a load and quarantine invalid or conflicting ones. Writes no other tables."""
    with warehouse.writer(JOB), staging(warehouse.spark, dense=True) as stage:
        unique_rows, duplicate_candidates = split_duplicate_candidates(bronze, stage)
        invalid_rows = stage(
            plans.classify_and_deduplicate(
                unique_rows, duplicate_candidates, plans.VALIDATED_COLUMNS
            ).filter("reason IS NOT NULL")
        )
        _quarantine(
            plans.rejections(duplicate_candidates, invalid_rows), warehouse, run
        )


def _store(bronze: DataFrame, warehouse: Warehouse, run: Run, stage: Stage) -> Batch:
    """Write a batch: quarantine first, events before their child tables, and run counts last as a success marker."""
    unique_rows, duplicate_candidates = split_duplicate_candidates(bronze, stage)
    batch = _classify_batch(
        plans.classify_and_deduplicate(unique_rows, duplicate_candidates, by_day=True),
        warehouse,
        run,
        stage,
    )
    rejected = stage(batch.rejections(duplicate_candidates))

    def record_counts() -> None:
        month = lit(run.period and run.period[:7]).cast("string").alias("run_month")
        warehouse.record(JOB, run, batch.counts(rejected).select(month, "*"))

    write_in_order(
        {
            warehouse.table("quarantined_events"): lambda: _quarantine(
                rejected, warehouse, run
            ),
            **_plan_delivery_writes(batch, warehouse, run, FAMILIES),
            warehouse.run_log(JOB): record_counts,
        }
    )
    return batch


def _classify_batch(
    classified: DataFrame, warehouse: Warehouse, run: Run, stage: Stage
) -> Batch:
    """Resolve merge outcomes with one delivery index lookup, first building the index from events if it is missing."""
    classified = stage(classified.sortWithinPartitions("bin"))
    index = warehouse.table("delivery_index")
    events = warehouse.table("events")
    if index.is_empty() and not events.is_empty():
        index.append(add_load_number(plans.build_index(events.read()), index, run))
    if index.is_empty():
        return Batch(
            classified,
            plans.resolve_merge_outcomes(
                classified, add_load_number(classified.drop("reason"), index, run)
            ).limit(0),
        )
    stored = index.read()
    duplicate_keys = RecurringKeys(
        classified.select("delivery_id"), stage, stored.select("delivery_id")
    )
    return Batch(
        classified,
        stage(
            plans.resolve_merge_outcomes(
                *(
                    duplicate_keys.shared(df, "delivery_id")
                    for df in (classified, stored)
                )
            )
        ),
    )


def _plan_delivery_writes(
    batch: Batch, warehouse: Warehouse, run: Run, families: Sequence[Family]
) -> Mapping[Table, Callable[[], None]]:
    """Return write callbacks for the index, the events table and the given family tables, in that order.

    Each table reads only the date partitions where the index has a row to replace, so new IDs read no existing files.
    The batch has already been partitioned by day, and all tables reuse that partitioning.
    """
    index = warehouse.table("delivery_index")
    events = warehouse.table("events")
    by_day = batch.keeps_partitions

    def write_family(family: Family) -> None:
        superseded = batch.displaced().filter(f"bin = '{family.table}'").drop("bin")
        warehouse.table(family.table).replace_keys(
            run.stamp(batch.family(family)), superseded, by_day=by_day
        )

    return {
        index: lambda: index.append(
            add_load_number(batch.index(), index, run), by_day=by_day
        ),
        events: lambda: events.replace_keys(
            run.stamp(batch.events()), batch.displaced().drop("bin"), by_day=by_day
        ),
        **{
            warehouse.table(family.table): partial(write_family, family)
            for family in families
        },
    }


def _quarantine(rejected: DataFrame, warehouse: Warehouse, run: Run) -> None:
    warehouse.table("quarantined_events").upsert(
        run.stamp(plans.quarantine_entries(rejected), "quarantined_at")
    )
