"""Usage silver job: load billing and usage envelopes into five daily tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from forgelake.days import Day, DayRange
from forgelake.plans.usage import records
from forgelake.plans.usage.tables import USAGE_TABLES, UsageTable
from forgelake.runs import Run
from forgelake.session import concurrently
from forgelake.sources.exports import empty_dataframe
from forgelake.sources.schemas import BY_TABLE
from forgelake.storage.collected import CollectedFolder
from forgelake.storage.staging import staging
from forgelake.storage.table import write_in_order
from forgelake.warehouse import Warehouse

JOB = "usage_silver"
MAX_BACKFILL_DAYS = 366


def run(
    warehouse: Warehouse, billing_path: str, usage_path: str, run_id: str | None = None
) -> DataFrame:
    """Load both bronze directories in one run and return the run's counts. Either directory may be empty."""
    return load(
        _read(warehouse, billing_path, usage_path, None), warehouse, Run.start(run_id)
    )


def backfill(
    warehouse: Warehouse,
    billing_path: str,
    usage_path: str,
    start: Day,
    end: Day,
    run_id: str | None = None,
) -> DataFrame:
    """Reload the partitions for a range of report dates to populate columns promoted since the original load.

    No checkpoint is read or updated, so the incremental load resumes where it left off.
    """
    days = DayRange.of(start, end, MAX_BACKFILL_DAYS)
    counts = load(
        _read(warehouse, billing_path, usage_path, days), warehouse, Run.start(run_id)
    )
    for table in USAGE_TABLES:
        validate_schema(warehouse, table)
    return counts


def validate_schema(warehouse: Warehouse, table: UsageTable) -> None:
    """Raise ``SchemaMismatchError`` unless the stored table has every declared column with the expected type."""
    expected = records.get_latest_records(
        empty_dataframe(warehouse.spark, BY_TABLE[f"{table.source}_envelopes"]), table
    )
    warehouse.table(table.name).check_schema(expected.schema)


def load(
    envelopes: Mapping[str, DataFrame], warehouse: Warehouse, run: Run
) -> DataFrame:
    """Load envelopes from one or both sources and return the run's counts."""
    tables = [table for table in USAGE_TABLES if table.source in envelopes]
    with warehouse.writer(JOB), staging(warehouse.spark) as stage:

        def classify_source(source: str) -> DataFrame:
            return stage(
                records.classify_and_deduplicate(envelopes[source], source), "bin"
            )

        classified = dict(
            zip(
                envelopes,
                concurrently(
                    warehouse.spark,
                    *(partial(classify_source, name) for name in envelopes),
                ),
            )
        )

        def write_table(table: UsageTable) -> None:
            _upsert(
                records.table_rows(classified[table.source], table),
                warehouse,
                run,
                table,
            )

        write_in_order(
            {
                warehouse.table("quarantined_records"): partial(
                    _quarantine, classified, warehouse, run
                ),
                **{
                    warehouse.table(table.name): partial(write_table, table)
                    for table in tables
                },
                warehouse.run_log(JOB): lambda: warehouse.record(
                    JOB, run, records.counts(classified)
                ),
            }
        )
    return warehouse.recorded(JOB, run)


def load_table(
    envelopes: DataFrame, warehouse: Warehouse, run: Run, table: UsageTable
) -> None:
    """Upsert records into a single table, skipping invalid envelopes and those of other record types."""
    with warehouse.writer(JOB):
        _upsert(records.get_latest_records(envelopes, table), warehouse, run, table)


def quarantine_only(
    envelopes: Mapping[str, DataFrame], warehouse: Warehouse, run: Run
) -> None:
    """Validate envelopes before a load and quarantine the invalid ones, without writing anything else."""
    with warehouse.writer(JOB):
        _quarantine(
            {source: records.validate(df, source) for source, df in envelopes.items()},
            warehouse,
            run,
        )


def _read(
    warehouse: Warehouse, billing_path: str, usage_path: str, days: DayRange | None
) -> dict[str, DataFrame]:
    paths = {"billing": billing_path, "usage": usage_path}
    return {
        source: CollectedFolder(warehouse.spark, path, source).read(days)
        for source, path in paths.items()
    }


def _upsert(df: DataFrame, warehouse: Warehouse, run: Run, table: UsageTable) -> None:
    warehouse.table(table.name).upsert(run.stamp(df), records.is_fresher)


def _quarantine(
    checked: Mapping[str, DataFrame], warehouse: Warehouse, run: Run
) -> None:
    entries = reduce(
        DataFrame.union,
        (records.quarantine_entries(df, source) for source, df in checked.items()),
    )
    warehouse.table("quarantined_records").upsert(run.stamp(entries, "quarantined_at"))
