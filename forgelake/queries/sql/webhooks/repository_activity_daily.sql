-- uses: deliveries
SELECT event_at::DATE AS event_day, organization_id, repository_id,
    count(*) FILTER (event_type = 'push') AS pushes,
    coalesce(sum(int_at['size']) FILTER (event_type = 'push'), 0)::BIGINT AS commits,
    count(DISTINCT pull_request_id) FILTER (step = 'pull_request opened') AS pull_requests_opened,
    count(DISTINCT pull_request_id) FILTER (step = 'pull_request closed' AND merged) AS pull_requests_merged,
    count(DISTINCT pull_request_id) FILTER (step = 'pull_request closed' AND NOT merged) AS pull_requests_closed,
    count(DISTINCT issue_id) FILTER (step = 'issues opened') AS issues_opened,
    count(DISTINCT issue_id) FILTER (step = 'issues closed') AS issues_closed,
    count(DISTINCT int_at['workflow_run.id']) FILTER (step = 'workflow_run completed') AS workflow_runs,
    count(DISTINCT int_at['workflow_job.id']) FILTER (step = 'workflow_job completed') AS workflow_jobs,
    count(DISTINCT sender_id) FILTER (event_family IN ('pushes', 'pull_requests', 'issues')) AS active_contributors,
    count(*) FILTER (event_family = 'security_alerts') AS security_alert_changes
FROM (
    SELECT *, event_type || ' ' || action AS step, int_at['pull_request.id'] AS pull_request_id,
        coalesce(flag_at['pull_request.merged'], false) AS merged,
        coalesce(int_at['issue.id'], int_at['issue_id']) AS issue_id
    FROM deliveries
)
WHERE repository_id IS NOT NULL
GROUP BY ALL
