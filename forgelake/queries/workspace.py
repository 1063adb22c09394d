"""Shared helpers for export queries: silver layer access, scratch warehouses and checkpoints."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelake.jobs import gold
from forgelake.plans.silver import DerivedSilver
from forgelake.reports import Inputs
from forgelake.session import configure, work_folder
from forgelake.sources.exports import read_export
from forgelake.sources.schemas import BY_TABLE
from forgelake.warehouse import Warehouse

# Default as-of timestamp for reports with a lookback window.
EXPORTED_AT = datetime(2026, 10, 1, tzinfo=timezone.utc)
# These columns identify the run that wrote a silver row, so their values differ between runs.
RUN_METADATA_COLUMNS = ("processing_run_id", "normalized_at", "quarantined_at")


class _ExportInputs(Inputs):
    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(BY_TABLE[name]).parquet(self.paths[name])


def get_export_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return an export's tables as report inputs."""
    return _ExportInputs(
        configure(spark), {name: f"{data_dir}/{name}.parquet" for name in BY_TABLE}
    )


def get_export_silver(spark: SparkSession, data_dir: str) -> DerivedSilver:
    """Return an export's silver layer, computed on the fly."""
    return DerivedSilver(partial(read_export, spark, data_dir))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared working directory."""
    lake_dir = work_folder(spark, "lake")
    return Warehouse(spark, f"{lake_dir}/warehouse", f"{lake_dir}/quarantine")


def new_checkpoint(spark: SparkSession) -> str:
    """Return a new, unused checkpoint location."""
    return work_folder(spark, "checkpoint")


def stored_as(name: str, df: DataFrame) -> DataFrame:
    """Write a derived table to a new warehouse and read it back."""
    warehouse = new_warehouse(df.sparkSession)
    gold.write_derived_table(warehouse, name, df)
    return warehouse.read(name)
