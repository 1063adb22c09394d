-- uses: run_deliveries, job_deliveries
WITH attempts AS (
    SELECT event_at, organization_id, repository_id, workflow_name, coalesce(run_attempt, 1) AS attempt, conclusion
    FROM run_deliveries
    WHERE action = 'completed' AND workflow_run_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workflow_run_id, attempt ORDER BY event_at DESC, received_at DESC, delivery_id DESC
    ) = 1
), jobs AS (
    SELECT event_at, organization_id, repository_id, workflow_name, workflow_job_id, runner_labels,
        date_sub('second', created_at, started_at) AS queued, date_sub('second', started_at, completed_at) AS executed
    FROM job_deliveries
    WHERE action = 'completed' AND workflow_job_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workflow_job_id ORDER BY event_at DESC, received_at DESC, delivery_id DESC
    ) = 1
)
SELECT event_at::DATE AS event_day, organization_id, repository_id, workflow_name,
    count(attempt) AS attempts,
    count(*) FILTER (conclusion = 'success') AS succeeded,
    count(*) FILTER (conclusion = 'failure') AS failed,
    count(*) FILTER (conclusion = 'cancelled') AS cancelled,
    count(*) FILTER (conclusion = 'timed_out') AS timed_out,
    avg((attempt > 1)::INT) AS rerun_rate,
    count(workflow_job_id) AS jobs,
    count(*) FILTER (list_contains(runner_labels, 'self-hosted')) AS self_hosted_jobs,
    quantile_disc(queued, 0.5) FILTER (queued >= 0) AS median_queue_seconds,
    quantile_disc(queued, 0.95) FILTER (queued >= 0) AS p95_queue_seconds,
    quantile_disc(executed, 0.5) FILTER (executed >= 0) AS median_execution_seconds,
    quantile_disc(executed, 0.95) FILTER (executed >= 0) AS p95_execution_seconds
FROM (FROM attempts UNION ALL BY NAME FROM jobs)
GROUP BY ALL
