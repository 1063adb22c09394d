"""Bronze storage for collected reports, where a retried task replaces only its own output.

Each task attempt writes JSON Lines to its own partition, ``year=/month=/day=/report_type=/
output=<enterprise>_<collection date>_<attempt>_<fingerprint>``, which is then recorded in the task's
manifest row. Updating that row atomically switches readers from the old output to the new one, even
if the new one is empty; no file is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from forgelake.days import DayRange, collect_distinct_days, filter_by_day_range
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import join_null_safe, avoid_large_broadcast
from forgelake.operators.merge import merge
from forgelake.plans.usage.collection import TASK_KEY
from forgelake.runs import Run
from forgelake.session import concurrently, with_settings, work_folder
from forgelake.sources.bronze import ENVELOPES
from forgelake.storage.table import TableLayout, Table

_REPORT_PARTITION_COLUMNS = ("year", "month", "day", "report_type")
# A scan uses several kilobytes of driver memory per file, so above this limit partitions are read separately.
_MAX_OUTPUTS_PER_SCAN = 4096
_MAX_CONCURRENT_FOLDERS = 4
_OUTPUTS_PER_TASK = 256
_RECORDS_PER_TASK = 100_000
# Disable parallel partition discovery, which would launch a task per output just to list a single file.
_NO_LISTING_JOBS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}


class CollectedFolder:
    """The billing or usage envelopes at ``path``, with their task metadata tables."""

    def __init__(self, spark: SparkSession, path: str, source: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.source = source
        self._reader = ENVELOPES[source]
        layout = TableLayout(TASK_KEY, "collection_date", key_fixes_day=True)
        self.manifests = Table(spark, f"{self.path}/_manifests", layout)
        self.archived_files = Table(
            spark,
            f"{self.path}/_archived_files",
            replace(layout, key=(*TASK_KEY, "file_index")),
        )

    def read(self, days: DayRange | None = None) -> DataFrame:
        """Read the envelopes of each task's current output, or all externally written ones if there are no manifests.

        If there are thousands of outputs, they are first compacted into a few large files in the shared work directory.
        """
        if self.manifests.is_empty():
            return self._reader.read(self.spark, self.path, days).filter(
                "output IS NULL"
            )
        return self._of_outputs(self.current_outputs(), days)

    def current_outputs(self) -> DataFrame:
        """Return the ``report_type``, ``report_day`` and ``output`` of each task that has an output."""
        return (
            self.manifests.read()
            .filter("output IS NOT NULL")
            .select("report_type", "report_day", "output")
        )

    def read_outputs(
        self, outputs: DataFrame, scratch_dir: str | None = None
    ) -> DataFrame:
        """Read the envelopes of one or more :meth:`current_outputs`, listing only the date range they span.

        If compaction is needed, the compacted copies are written to the new directory ``scratch_dir``.
        """
        days = collect_distinct_days(outputs, "report_day")
        return self._of_outputs(outputs, DayRange.of(min(days), max(days)), scratch_dir)

    def still_to_publish(self, outcomes: DataFrame) -> DataFrame:
        """Return the tasks in ``outcomes`` that have no current output with the same download fingerprint."""
        if self.manifests.is_empty():
            return outcomes
        published = self.manifests.read().filter("endswith(output, hex(fingerprint))")
        return join_null_safe(
            outcomes, published, [*TASK_KEY, "fingerprint"], "left_anti"
        )

    def publish(self, envelopes: DataFrame, outcomes: DataFrame, run: Run) -> None:
        """Write the envelopes, then point the manifests of successful tasks at their new outputs."""
        attempt_id = f"{run.at:%Y%m%dT%H%M%S%f}{uuid.uuid4().hex[:4]}"
        output_expr = f"concat_ws('_', enterprise_slug, collection_date, '{attempt_id}', hex(fingerprint))"
        output_df = envelopes.selectExpr(
            "* EXCEPT (fingerprint)", f"{output_expr} AS output"
        )
        writer = output_df.hint(
            "rebalance", *_REPORT_PARTITION_COLUMNS
        ).write.partitionBy(*_REPORT_PARTITION_COLUMNS, "output")
        writer.json(self.path, mode="append")
        self.note_outcomes(outcomes, run, f"nvl2(record_count, {output_expr}, NULL)")

    def note_outcomes(
        self, outcomes: DataFrame, run: Run, output_expr: str = "string(NULL)"
    ) -> None:
        """Upsert the manifests of the given tasks. A task keeps its previous output if ``output_expr`` is null."""

        def merge_manifests(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            joined = join_null_safe(
                incoming,
                existing.selectExpr(*TASK_KEY, "output AS earlier"),
                TASK_KEY,
                "left",
            )
            return merge(
                existing,
                joined.selectExpr(
                    "* EXCEPT (output, earlier)", "nvl(output, earlier) AS output"
                ),
                TASK_KEY,
            )

        self.manifests.combine(
            run.stamp(outcomes.selectExpr("*", f"{output_expr} AS output"), "noted_at"),
            merge_manifests,
        )

    def note_files(self, files: DataFrame, outcomes: DataFrame) -> None:
        """Replace the file sizes and hashes of the tasks in ``outcomes``."""
        self.archived_files.replace_keys(files, outcomes.select(*TASK_KEY))

    def _of_outputs(
        self, outputs: DataFrame, days: DayRange | None, scratch_dir: str | None = None
    ) -> DataFrame:
        partitions = summarize(
            filter_by_day_range(
                self.manifests.read().filter("output IS NOT NULL"), "report_day", days
            ),
            ["report_day", "report_type"],
            outputs="count(*)",
            records="nvl(sum(record_count), 0)",
        ).collect()
        if sum(partition.outputs for partition in partitions) > _MAX_OUTPUTS_PER_SCAN:
            envelopes = self._gathered(
                partitions, scratch_dir or work_folder(self.spark, "result")
            )
        else:
            envelopes = self._reader.read(self.spark, self.path, days)
        output_keys = outputs.selectExpr(
            "report_type", "string(report_day) AS report_day", "output"
        )
        return envelopes.join(
            avoid_large_broadcast(output_keys), output_keys.columns, "left_semi"
        ).select(envelopes.columns)

    def _gathered(self, partitions: Sequence[Row], scratch_dir: str) -> DataFrame:
        """Read report partitions from compacted copies, made a few at a time so that no scan lists every file."""
        session = with_settings(self.spark, _NO_LISTING_JOBS)
        compacted_paths = {
            partition: f"{scratch_dir}/{index}"
            for index, partition in enumerate(partitions)
        }

        def compact_partitions(batch: Sequence[Row]) -> None:
            for partition in batch:
                day_range = DayRange(partition.report_day, partition.report_day)
                df = self._reader.read(
                    session,
                    self.path,
                    day_range,
                    f"report_type={partition.report_type}",
                )
                num_tasks = (
                    partition.outputs // _OUTPUTS_PER_TASK
                    + partition.records // _RECORDS_PER_TASK
                    + 1
                )
                df.coalesce(num_tasks).write.parquet(
                    compacted_paths[partition], compression="zstd"
                )

        concurrently(
            self.spark,
            *(
                partial(compact_partitions, partitions[i::_MAX_CONCURRENT_FOLDERS])
                for i in range(_MAX_CONCURRENT_FOLDERS)
            ),
        )
        return self.spark.read.parquet(*compacted_paths.values())
