"""Spark session setup, configuration and the shared working directory for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Applied unless already set on the session.
_DEFAULTS = {
    # The default INT96 timestamps have no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow adaptive query execution to optimize cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Limit the shuffle data per task, and therefore per output file.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Tiny shuffle partitions can still be expensive, e.g. when decompressing gzip objects or writing day partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Listing a few hundred day partitions on the driver is faster than scheduling a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Keep Arrow batches small: they contain whole payloads and files, and Python holds several copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("forgelake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Set the session time zone to UTC, and apply the library defaults and any extra ``defaults`` where unset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in {**_DEFAULTS, **(defaults or {})}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with ``settings`` overridden. The original session is unaffected."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for name, value in spark.conf.getAll.items() - initial_conf.items():
        # A builder can add core configs to a running session, but Spark rejects them in conf.set().
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    for name, value in settings.items():
        new_session.conf.set(name, value)
    return new_session


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelake-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none is left running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
