"""Append-only datasets with Hive-style ``year=/month=/day=`` partitioning, compatible with any reader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.runs import Run
from forgelake.storage.files import Folder


def append_once(
    df: DataFrame,
    path: str,
    file_format: str,
    subpartition_col: str,
    run: Run,
    timestamp_col: str,
) -> None:
    """Idempotently append a run's rows, partitioned by processing day and ``subpartition_col``.

    ``timestamp_col`` must hold the run timestamp. A retry uses it to find the rows written by earlier
    attempts and appends only the rest, so files are never overwritten during a concurrent read.
    """
    spark = df.sparkSession
    day_partition = f"year={run.at:%Y}/month={run.at:%m}/day={run.at:%d}"
    if run.is_retry and Folder(spark, path).exists(day_partition):
        existing = (
            spark.read.schema(df.schema)
            .option("basePath", path)
            .load(f"{path}/{day_partition}", file_format)
        )
        df = df.exceptAll(
            existing.filter(col(timestamp_col) == run.at).select(df.columns)
        )
    writer = df.write.partitionBy("year", "month", "day", subpartition_col)
    writer.save(
        path,
        file_format,
        mode="append",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
