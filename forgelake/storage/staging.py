"""Materialize or cache intermediate results for reuse across Spark actions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from forgelake.session import work_folder
from forgelake.storage.files import Folder

# Small row groups keep highly compressed files splittable across many tasks.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024 * 1024),
}


class Stage(Protocol):
    """A variant of :func:`materialize` whose tables are scoped to a :func:`staging` block."""

    def __call__(self, rows: DataFrame, *folders: str) -> DataFrame: ...


def materialize(
    rows: DataFrame, *folders: str, path: str | None = None, dense: bool = False
) -> DataFrame:
    """Write rows to the shared work directory and read them back, to truncate lineage and survive executor loss.

    Partitioning by the ``folders`` columns enables partition pruning downstream. ``dense`` enables zstd
    compression, which roughly halves the file size at the cost of slightly slower writes.
    """
    spark = rows.sparkSession
    path = path or work_folder(spark, "result")
    rows.write.options(**(_PARQUET_WRITE_OPTIONS if dense else {})).parquet(
        path, partitionBy=list(folders)
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path under the shared work directory and delete it on exit."""
    parent_dir, _, dir_name = work_folder(spark, "staging").rpartition("/")
    try:
        yield f"{parent_dir}/{dir_name}"
    finally:
        Folder(spark, parent_dir).discard(dir_name)


@contextmanager
def staging(spark: SparkSession, dense: bool = False) -> Iterator[Stage]:
    """Yield a :class:`Stage` that writes its tables to a temporary directory, deleted on exit."""
    table_ids = count()
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows, *folders: materialize(
            rows, *folders, path=f"{scratch_dir}/{next(table_ids)}", dense=dense
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is kept, so partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
