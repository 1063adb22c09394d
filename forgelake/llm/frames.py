"""Spark utilities shared by the operators: size-bounded batching, row keys and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.llm.arrays import flag_run_starts, lengths_to_offsets
from forgelake.session import configure
from forgelake.storage.staging import Stage, materialize

# Sized so that the working arrays for one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 19
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts even when ``doc_id`` is null or duplicated."""
    # Match the stored key's type exactly, so joins need no cast and can reuse the existing partitioning.
    return F.struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Wrap each document as a ``key`` and a ``row`` struct to avoid name collisions with intermediate columns."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))


def settle(df: DataFrame, stage: Stage = materialize) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark clean up its upstream shuffle files immediately."""
    conf = configure(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def split_text_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return slices that divide texts into batches of about ``batch_bytes``. A single text is never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(flag_run_starts(starts // batch_bytes)), len(texts)]
        )
    ]


def make_text_udf(
    func: Callable[..., Sequence], schema_ddl: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl``.

    ``func`` takes Arrow arrays, the first of which holds about ``batch_bytes`` of text, and returns one
    array or list per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_in_batches(*columns):
        results = (
            func(*(column[batch_slice] for column in columns))
            for batch_slice in split_text_batches(columns[0], batch_bytes)
        )
        return pa.concat_batches(
            list(_to_record_batches(results, arrow_schema))
        ).to_struct_array()

    return arrow_udf(apply_in_batches, schema)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, regardless of later filters or projections."""
    fields = inline(array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function whose results each hold one array or list per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame,
    sort_columns: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. A batch may contain many small groups.

    The first of ``sort_columns`` is the bigint group key. The caller must bound the group size.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in _rebatch_by_group(batches, sort_columns[0], batch_bytes):
            yield from func(batch)

    return map_batches(
        df.repartition(sort_columns[0]).sortWithinPartitions(*sort_columns),
        apply_to_groups,
        schema_ddl,
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches at group boundaries, buffering each batch's last slice in case its group continues."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(flag_run_starts(batch[group_key].to_numpy()))
        split_points = starts[
            flag_run_starts(starts * batch.nbytes // len(batch) // batch_bytes)
        ]
        yield from (batch[start:end] for start, end in pairwise(split_points))
        pending = [batch[split_points[-1] :]]
    yield from pending


def _to_record_batches(
    results: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert results to record batches, then release unused memory.

    Python workers are reused across tasks and would otherwise each retain their peak memory.
    """
    yield from (_to_record_batch(columns, schema) for columns in results)
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the system memory pool.
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
