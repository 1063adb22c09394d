"""Tests that a backlog is split into runs without sorting its rows."""

from __future__ import annotations

from forgelake.streaming.runner import process_available_batches

ROW_COUNT = 3000
# Forces every sort to spill after the configured number of rows, simulating data that exceeds task memory.
SPILL_THRESHOLD_CONFIG_KEY = "spark.shuffle.spill.numElementsForceSpillThreshold"


def get_spilled_bytes(spark, job_group: str) -> int:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    return sum(
        context.statusStore().lastStageAttempt(stage_id).diskBytesSpilled()
        for stage_id in stage_ids
    )


def test_backlog_is_split_by_period_without_spilling(spark, tmp_path):
    landing_path = str(tmp_path / "landed")
    runs = []
    job_groups = set()
    backlog_df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id", "make_date(2026, nullif(int(id % 3), 0), 1) AS month"
    )
    backlog_df.write.parquet(landing_path)

    def capture_batch(batch_df, run) -> None:
        job_groups.add(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        runs.append((run.period, sorted(row.id for row in batch_df.collect())))

    spark_conf = spark.sparkContext._jsc.sc().env().conf()
    spark_conf.set(SPILL_THRESHOLD_CONFIG_KEY, "500")
    try:
        process_available_batches(
            spark.readStream.schema(backlog_df.schema).parquet(landing_path),
            str(tmp_path / "checkpoint"),
            capture_batch,
            "month",
        )
    finally:
        spark_conf.remove(SPILL_THRESHOLD_CONFIG_KEY)
    periods = ("none", "2026-01-01", "2026-02-01")
    assert runs == [
        (period, list(range(first_id, ROW_COUNT, 3)))
        for first_id, period in enumerate(periods)
    ]
    assert get_spilled_bytes(spark, *job_groups) == 0
