"""Workflow run and job metrics. Each run or job has many deliveries, so metrics deduplicate them first."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.days import DayRange, filter_by_day_range
from forgelake.functions.measures import percent, percentiles, ratio
from forgelake.functions.times import seconds_if_ordered, seconds_unless_negative
from forgelake.operators.grouping import latest_by, summarize
from forgelake.plans.silver import Silver, recency_order
from forgelake.plans.webhooks.families import WORKFLOW_JOBS, WORKFLOW_RUNS

RUN_STATE_ORDER = recency_order("run_attempt", "updated_at")
_ATTEMPT_KEY = ("workflow_run_id", "run_attempt")


def workflow_runs_current(silver: Silver) -> DataFrame:
    """Return the latest known state of each run. An in-progress rerun supersedes the previous attempt."""
    identity_columns = ("repository_id", "workflow_id", "workflow_name")
    state_columns = (
        "status",
        "conclusion",
        "head_branch",
        "created_at",
        "run_started_at",
        "updated_at",
    )
    latest = latest_by(
        _runs(silver, *identity_columns, *state_columns),
        ["workflow_run_id"],
        RUN_STATE_ORDER,
    )
    return latest.selectExpr(
        "workflow_run_id",
        "delivery_id",
        *identity_columns,
        "run_attempt",
        *state_columns,
        "received_at",
    )


def workflow_job_lifecycle(silver: Silver) -> DataFrame:
    """Aggregate each job's queued, running and completed deliveries into one row."""
    latest_expr = (
        f"max(struct({', '.join(recency_order('event_at'))}, status, conclusion))"
    )
    return summarize(
        _jobs(silver, "status", "conclusion", "runner_labels"),
        ["workflow_job_id"],
        latest_status=f"{latest_expr}.status",
        latest_conclusion=f"{latest_expr}.conclusion",
        created_at="min(created_at)",
        started_at="min(started_at)",
        completed_at="max(completed_at)",
        runner_labels="max(runner_labels)",
        lifecycle_deliveries="count(*)",
    )


def workflow_attempts_daily(silver: Silver, days: DayRange | None = None) -> DataFrame:
    """Count completed attempts per day and conclusion, with the daily success rate. Reruns are counted separately."""
    runs = filter_by_day_range(
        _runs(silver, "status", "conclusion", "updated_at"), "updated_at", days
    )
    completed = runs.filter(
        "action = 'completed' AND status = 'completed' AND updated_at IS NOT NULL"
    )
    daily_counts = summarize(
        latest_by(completed, _ATTEMPT_KEY, recency_order("updated_at")),
        [
            "to_date(updated_at) AS completion_day",
            "coalesce(conclusion, 'unknown') AS conclusion",
        ],
        attempts="count(*)",
    )
    day_window = "OVER (PARTITION BY completion_day)"
    success_rate_expr = percent(
        f"sum(if(conclusion = 'success', attempts, 0)) {day_window}",
        f"sum(attempts) {day_window}",
    )
    return daily_counts.selectExpr("*", f"{success_rate_expr} AS day_success_rate")


def job_timing_daily(silver: Silver, days: DayRange | None = None) -> DataFrame:
    """Compute total execution minutes and the median and p95 of duration and queue time per completion day."""
    jobs = filter_by_day_range(_jobs(silver, "status"), "completed_at", days)
    completed = jobs.filter(
        "action = 'completed' AND status = 'completed' AND completed_at IS NOT NULL"
    )
    job_timings = latest_by(
        completed, ["workflow_job_id"], recency_order("completed_at")
    ).selectExpr(
        "to_date(completed_at) AS completion_day",
        f"{seconds_if_ordered('started_at', 'completed_at')} AS duration",
        f"{seconds_if_ordered('created_at', 'started_at')} AS wait",
    )
    return summarize(
        job_timings,
        ["completion_day"],
        jobs="count(*)",
        execution_minutes="sum(duration) / 60",
        **percentiles(
            "duration / 60", median_duration_minutes=0.5, p95_duration_minutes=0.95
        ),
        **percentiles("wait / 60", median_wait_minutes=0.5, p95_wait_minutes=0.95),
    )


def actions_usage_daily(silver: Silver) -> DataFrame:
    """Aggregate attempts, outcomes, reruns and job timings per day, repository and workflow."""
    workflow_keys = ["organization_id", "repository_id", "workflow_name"]
    group_keys = ["to_date(event_at) AS event_day", *workflow_keys]
    is_completed = "action = 'completed'"
    order_columns = recency_order("event_at")
    attempts = latest_by(
        _runs(silver, *workflow_keys, "conclusion").filter(is_completed),
        _ATTEMPT_KEY,
        order_columns,
    )
    jobs = latest_by(
        _jobs(silver, *workflow_keys, "runner_labels").filter(is_completed),
        ["workflow_job_id"],
        order_columns,
    )
    job_facts = jobs.selectExpr(
        *group_keys,
        "workflow_job_id",
        "array_contains(runner_labels, 'self-hosted') AS self_hosted",
        f"{seconds_unless_negative('created_at', 'started_at')} AS queued",
        f"{seconds_unless_negative('started_at', 'completed_at')} AS executed",
    )
    return summarize(
        attempts.selectExpr(*group_keys, "run_attempt", "conclusion").unionByName(
            job_facts, allowMissingColumns=True
        ),
        ["event_day", *workflow_keys],
        attempts="count(run_attempt)",
        succeeded="count_if(conclusion = 'success')",
        failed="count_if(conclusion = 'failure')",
        cancelled="count_if(conclusion = 'cancelled')",
        timed_out="count_if(conclusion = 'timed_out')",
        rerun_rate=ratio("count_if(run_attempt > 1)", "count(run_attempt)"),
        jobs="count(workflow_job_id)",
        self_hosted_jobs="count_if(self_hosted)",
        **percentiles("queued", median_queue_seconds=0.5, p95_queue_seconds=0.95),
        **percentiles(
            "executed", median_execution_seconds=0.5, p95_execution_seconds=0.95
        ),
    )


def _runs(silver: Silver, *columns: str) -> DataFrame:
    runs = silver.family(WORKFLOW_RUNS, *_ATTEMPT_KEY, *columns).filter(
        "workflow_run_id IS NOT NULL"
    )
    return runs.fillna(1, "run_attempt")


def _jobs(silver: Silver, *columns: str) -> DataFrame:
    jobs = silver.family(
        WORKFLOW_JOBS,
        "workflow_job_id",
        "created_at",
        "started_at",
        "completed_at",
        *columns,
    )
    return jobs.filter("workflow_job_id IS NOT NULL")
