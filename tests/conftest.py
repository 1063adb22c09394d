"""Fixtures for a shared Spark session, the sample tables and an empty warehouse."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from forgelake.session import get_session
from forgelake.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
        # Avoid creating a checksum file for each of the many tiny files the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    return get_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", tmp_path / "quarantine")


@pytest.fixture
def losses(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Simulate executor loss by dropping all shuffle outputs and cached blocks before and after every write."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    original_write = DataFrameWriter.parquet
    loss_events = []

    def simulate_executor_loss() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        loss_events.append(1)

    def write_with_executor_loss(*args, **kwargs) -> None:
        simulate_executor_loss()
        original_write(*args, **kwargs)
        simulate_executor_loss()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    return loss_events
