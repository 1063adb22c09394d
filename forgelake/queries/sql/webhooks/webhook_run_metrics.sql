-- uses: monthly_rows
SELECT coalesce(strftime(run, '%Y-%m'), 'none') AS run_month,
    count(*) AS source_rows,
    count(*) FILTER (outcome = 'stored') AS canonical_rows,
    count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
    count(fault) AS invalid_rows,
    count(*) FILTER (outcome = 'conflicting_payload_hash') AS batch_conflicts,
    count(*) FILTER (outcome = 'conflicting_canonical_payload') AS target_conflicts,
    count(DISTINCT [delivery_id, payload_sha256, bronze_object_path, outcome])
        FILTER (outcome NOT IN ('stored', 'duplicate')) AS quarantined_rows,
    count(*) FILTER (outcome = 'stored' AND event_type = 'workflow_run') AS workflow_run_rows,
    count(*) FILTER (outcome = 'stored' AND event_type = 'workflow_job') AS workflow_job_rows,
    count(*) FILTER (outcome = 'stored' AND event_family = 'pushes') AS push_rows,
    count(*) FILTER (outcome = 'stored' AND event_family = 'pull_requests') AS pull_request_rows,
    count(*) FILTER (outcome = 'stored' AND event_family = 'issues') AS issue_rows,
    count(*) FILTER (outcome = 'stored' AND event_family = 'security_alerts') AS security_alert_rows,
    count(*) FILTER (outcome = 'stored' AND event_family = 'organization_activity') AS organization_activity_rows
FROM monthly_rows
GROUP BY ALL
