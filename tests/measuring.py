"""Capture Spark execution metrics for a code block: completed tasks, shuffle bytes and DataFrames written."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Disable automatic broadcasting so that joins are planned as they would be for large tables.
NO_AUTO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass
class ExecutionMetrics:
    tasks: int = 0
    shuffled_bytes: int = 0
    written: list[DataFrame] = field(default_factory=list, repr=False)


@contextmanager
def measured(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[ExecutionMetrics]:
    """Run a block with temporary Spark config overrides. The yielded metrics are complete only after it exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    original_write = DataFrameWriter.parquet
    local_dirs = list(
        sc._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    shuffle_file_sizes: dict[str, int] = {}

    def record_shuffle_file_sizes() -> None:
        for directory, _, filenames in (
            entry for local_dir in local_dirs for entry in os.walk(local_dir)
        ):
            for filename in (
                filename for filename in filenames if filename.endswith(".data")
            ):
                with suppress(FileNotFoundError):
                    shuffle_file_sizes[filename] = os.path.getsize(
                        f"{directory}/{filename}"
                    )

    def write_and_record(writer: DataFrameWriter, *args, **kwargs) -> None:
        original_write(writer, *args, **kwargs)
        record_shuffle_file_sizes()
        metrics.written.append(writer._df)

    record_shuffle_file_sizes()
    existing_files = set(shuffle_file_sizes)
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with patch.object(DataFrameWriter, "parquet", write_and_record):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics.tasks = sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
    metrics.shuffled_bytes = sum(
        size
        for filename, size in shuffle_file_sizes.items()
        if filename not in existing_files
    )
