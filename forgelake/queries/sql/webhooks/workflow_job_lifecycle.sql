-- uses: job_deliveries
SELECT workflow_job_id,
    last(status ORDER BY event_at, received_at, delivery_id) AS latest_status,
    last(conclusion ORDER BY event_at, received_at, delivery_id) AS latest_conclusion,
    min(created_at) AS created_at, min(started_at) AS started_at, max(completed_at) AS completed_at,
    arg_max(runner_labels, [(label IS NOT NULL, label) FOR label IN runner_labels]) AS runner_labels,
    count(*) AS lifecycle_deliveries
FROM job_deliveries
WHERE workflow_job_id IS NOT NULL
GROUP BY ALL
