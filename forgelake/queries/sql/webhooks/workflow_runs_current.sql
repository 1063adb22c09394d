-- uses: run_deliveries
SELECT workflow_run_id, delivery_id, repository_id, workflow_id, workflow_name,
    coalesce(run_attempt, 1) AS run_attempt, status, conclusion, head_branch, created_at, run_started_at, updated_at
FROM run_deliveries
WHERE workflow_run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY workflow_run_id
    ORDER BY coalesce(run_attempt, 1) DESC, updated_at DESC, received_at DESC, delivery_id DESC
) = 1
