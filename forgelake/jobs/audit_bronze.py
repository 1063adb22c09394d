"""Audit bronze job: normalize gzip objects into typed bronze records and replay retained objects.

Bronze is append-only and partitioned by processing hour, so a late or replayed event never rewrites an
old partition. Event time is kept as a regular column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forgelake.plans.audit import normalize as plans
from forgelake.plans.audit import replay as choice
from forgelake.plans.audit.replay import DEFAULT_BATCH_SIZE, KeyRange
from forgelake.runs import Run
from forgelake.session import concurrently
from forgelake.sources.audit_files import read_audit_files, read_empty_audit_files
from forgelake.sources.bronze import AUDIT_QUARANTINE
from forgelake.storage.folders import append_once
from forgelake.storage.staging import Stage, materialize, staging
from forgelake.warehouse import Warehouse

JOB = "audit_normalize"
_CALL_COLUMNS = ("call_number", "resume_key")


@dataclass(frozen=True)
class AuditBronze:
    """Writes normalized records and quarantine entries to their paths, and logs run counts in ``warehouse``."""

    warehouse: Warehouse
    bronze_path: str
    quarantine_path: str

    def run(self, source_path: str, run_id: str | None = None) -> DataFrame:
        """Normalize every audit file under ``source_path`` and return counts by arrival hour."""
        return self.load(
            read_audit_files(self.warehouse.spark, source_path), Run.start(run_id)
        )

    def load(self, objects: DataFrame, run: Run) -> DataFrame:
        """Normalize each row of ``objects``, including duplicates, and return counts by arrival hour."""
        with staging(self.warehouse.spark) as stage:
            self._store(objects, run, stage)
        return self.warehouse.recorded(JOB, run)

    def refuse_empty_files(self, source_path: str) -> None:
        """Quarantine zero-byte files that are not already quarantined. The streaming file source never emits them."""
        spark = self.warehouse.spark
        quarantined = AUDIT_QUARANTINE.read(spark, self.quarantine_path)
        existing_keys = quarantined.selectExpr(
            "source_object_key AS object_key", "source_object_version AS version_id"
        )
        new_files = read_empty_audit_files(spark, source_path).join(
            existing_keys, existing_keys.columns, "left_anti"
        )
        if not new_files.isEmpty():
            self.load(new_files, Run.start())

    def replay_range(
        self,
        notifications: DataFrame,
        key_range: KeyRange,
        run: Run,
        batch_size: int = DEFAULT_BATCH_SIZE,
        max_batches: int | None = None,
    ) -> DataFrame:
        """Reprocess the current version of each object in a key range and return a report covering every key.

        Keys are split into batches in ascending order. By default all batches are processed at once.
        If ``max_batches`` limits them, use the greatest ``resume_key`` as the next ``start_after``.
        """
        choice.validate_batch_size(batch_size)
        with staging(self.warehouse.spark) as stage:
            selected = key_range.select(notifications)
            batches = choice.plan_batches(selected, batch_size, stage)
            if max_batches is not None:
                batches = batches.filter(f"call_number <= {max_batches:d}")
            objects = plans.current_objects(selected).join(batches, "object_key")
            return materialize(
                choice.replay_report(
                    self._store(objects, run, stage, _CALL_COLUMNS), _CALL_COLUMNS
                )
            )

    def replay_listed(
        self,
        notifications: DataFrame,
        objects: Iterable[tuple[str, str | None]],
        run: Run,
    ) -> DataFrame:
        """Reprocess objects given as ``(key, version)`` pairs and return a report. The version may be None."""
        requested = choice.select_requested_objects(notifications, objects)
        with staging(self.warehouse.spark) as stage:
            return materialize(choice.replay_report(self._store(requested, run, stage)))

    def _store(
        self,
        objects: DataFrame,
        run: Run,
        stage: Stage,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        outcomes = stage(
            plans.normalize(objects, run.at, ["arrived_at", *passthrough_columns])
        )
        records = plans.valid_records(outcomes)
        quarantined = plans.quarantine_entries(outcomes).hint("rebalance")
        concurrently(
            self.warehouse.spark,
            lambda: append_once(
                records, self.bronze_path, "parquet", "hour", run, "normalized_at"
            ),
            lambda: append_once(
                quarantined,
                self.quarantine_path,
                "json",
                "reason",
                run,
                "quarantined_at",
            ),
        )
        self.warehouse.record(JOB, run, plans.outcome_counts(outcomes))
        return outcomes
