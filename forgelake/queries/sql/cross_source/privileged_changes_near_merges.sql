-- uses: audit_events, pull_request_states
SELECT event_day, change.repository_id, count(DISTINCT document_id) AS privileged_events,
    count(DISTINCT pull.pull_request_id) AS pull_requests_merged
FROM audit_events AS change
LEFT JOIN pull_request_states AS pull
    ON pull.repository_id = change.repository_id
    AND merged_at BETWEEN event_timestamp - INTERVAL 24 HOUR AND event_timestamp + INTERVAL 24 HOUR
WHERE change.repository_id IS NOT NULL
    AND change.action IN ('protected_branch.destroy', 'repository_ruleset.destroy', 'repo.update_member')
GROUP BY ALL
