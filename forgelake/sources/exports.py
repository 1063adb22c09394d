"""Flat exports: a directory with one Parquet file or directory, ``<table>.parquet``, per input table.

Exports store each bronze row's partition values and source file as regular columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgelake.session import configure
from forgelake.sources.schemas import BY_TABLE


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table."""
    return (
        configure(spark)
        .read.schema(BY_TABLE[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def stream_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table as a file stream."""
    # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
    return (
        configure(spark)
        .readStream.schema(BY_TABLE[table])
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema. Running a plan on it gives the plan's output schema."""
    return spark.read.schema(schema).parquet().limit(0)
