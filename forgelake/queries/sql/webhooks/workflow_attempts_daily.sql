-- uses: run_deliveries
WITH finished AS (
    SELECT updated_at::DATE AS completion_day, coalesce(conclusion, 'unknown') AS conclusion
    FROM run_deliveries
    WHERE action = 'completed' AND status = 'completed' AND workflow_run_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workflow_run_id, coalesce(run_attempt, 1)
        ORDER BY updated_at DESC, received_at DESC, delivery_id DESC
    ) = 1
)
SELECT DISTINCT completion_day, conclusion, count(*) OVER (PARTITION BY completion_day, conclusion) AS attempts,
    avg(if(conclusion = 'success', 100, 0)) OVER (PARTITION BY completion_day) AS day_success_rate
FROM finished
