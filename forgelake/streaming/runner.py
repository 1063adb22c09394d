"""Process streaming micro-batches as retryable runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from forgelake.days import collect_distinct_days
from forgelake.runs import Run
from forgelake.storage.files import Folder
from forgelake.storage.staging import Stage, staging

BatchHandler = Callable[[DataFrame, Run], object]

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group. A task that reaches this many periods falls back to sorting its remaining rows.
_MAX_OPEN_PERIODS = 8


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    period_expr: str | None = None,
) -> None:
    """Process every pending micro-batch with ``handler``, then stop.

    Spark marks a batch's files as processed only after ``handler`` returns. If it raises, the exception
    propagates, and the next call retries the same rows with the same run id and timestamp.

    If the date expression ``period_expr`` is given, each batch is split into one run per value, null dates first.
    A backlog then gives the same result as on-time loads, and a restart resumes from the first unfinished run.
    """
    runs_folder = Folder(stream.sparkSession, f"{checkpoint}/runs")
    failures: list[Exception] = []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            if period_expr:
                _process_batch_by_period(
                    batch.selectExpr("*", f"{period_expr} AS _period"),
                    batch_id,
                    handler,
                    runs_folder,
                )
            else:
                handler(batch, _get_or_create_run(runs_folder, str(batch_id)))
        except Exception as error:
            failures.append(error)
            raise

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{checkpoint}/progress")
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not failures:
            raise
    finally:
        query.stop()
    if failures:
        raise failures[0]


def _process_batch_by_period(
    batch: DataFrame, batch_id: int, handler: BatchHandler, runs_folder: Folder
) -> None:
    with staging(batch.sparkSession, dense=True) as stage:
        rows = _stage_by_period(batch, stage)
        for period in sorted(
            collect_distinct_days(rows, "_period"), key=lambda day: day or ""
        ) or [None]:
            run_name = f"{batch_id}-{period or 'none'}"
            if not runs_folder.exists(f"{run_name}.done"):
                run = replace(
                    _get_or_create_run(runs_folder, run_name), period=period or "none"
                )
                handler(
                    rows.filter(rows["_period"].eqNullSafe(period)).drop("_period"), run
                )
                runs_folder.publish_json(f"{run_name}.done", {})


def _stage_by_period(batch: DataFrame, stage: Stage) -> DataFrame:
    """Stage rows by period using concurrent file writers. By default Spark sorts each task's rows, spilling on large inputs.

    A streaming query runs in a cloned session, so the config change does not affect other queries.
    """
    conf = batch.sparkSession.conf
    previous_max_writers = conf.get(_MAX_WRITERS_CONFIG_KEY)
    conf.set(_MAX_WRITERS_CONFIG_KEY, _MAX_OPEN_PERIODS)
    try:
        return stage(batch, "_period")
    finally:
        conf.set(_MAX_WRITERS_CONFIG_KEY, previous_max_writers)


def _get_or_create_run(runs_folder: Folder, run_name: str) -> Run:
    if runs_folder.exists(f"{run_name}.json"):
        run_metadata = runs_folder.read_json(f"{run_name}.json")
        return Run(
            run_metadata["id"],
            datetime.fromisoformat(run_metadata["at"]),
            is_retry=True,
        )
    run = Run.start()
    runs_folder.publish_json(
        f"{run_name}.json", {"id": run.id, "at": run.at.isoformat()}
    )
    return run
