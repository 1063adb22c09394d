-- uses: job_deliveries
WITH finished AS (
    SELECT completed_at::DATE AS completion_day,
        CASE WHEN completed_at >= started_at THEN date_sub('second', started_at, completed_at) END AS ran,
        CASE WHEN started_at >= created_at THEN date_sub('second', created_at, started_at) END AS waited
    FROM job_deliveries
    WHERE action = 'completed' AND status = 'completed' AND workflow_job_id IS NOT NULL AND completed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workflow_job_id ORDER BY completed_at DESC, received_at DESC, delivery_id DESC
    ) = 1
)
SELECT completion_day, count(*) AS jobs, sum(ran) / 60 AS execution_minutes,
    quantile_disc(ran, 0.5) / 60 AS median_duration_minutes, quantile_disc(ran, 0.95) / 60 AS p95_duration_minutes,
    quantile_disc(waited, 0.5) / 60 AS median_wait_minutes, quantile_disc(waited, 0.95) / 60 AS p95_wait_minutes
FROM finished
GROUP BY ALL
