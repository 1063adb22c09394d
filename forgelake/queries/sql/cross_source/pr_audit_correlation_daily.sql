-- uses: classified_events, pull_request_states
WITH merges AS (
    SELECT merged_at::DATE AS event_day, repository_id, pull_request_id, merged_at
    FROM pull_request_states
    WHERE repository_id IS NOT NULL AND merged_at IS NOT NULL
), changes AS (
    SELECT event_day, repository_id, governance_class,
        CASE
            WHEN pull_request_id IN (SELECT pull_request_id FROM merges) THEN 'direct'
            WHEN EXISTS (
                FROM merges
                WHERE merges.repository_id = change.repository_id
                    AND merged_at BETWEEN event_timestamp - INTERVAL 24 HOUR AND event_timestamp + INTERVAL 24 HOUR
            ) THEN 'heuristic'
        END AS link
    FROM classified_events AS change
    WHERE repository_id IS NOT NULL AND governance_class IN ('branch_rules', 'access')
)
SELECT event_day, repository_id, count(merged_at) AS pull_requests_merged,
    count(*) FILTER (governance_class = 'branch_rules') AS branch_rule_changes,
    count(*) FILTER (governance_class = 'access') AS access_changes,
    count(link) FILTER (governance_class = 'branch_rules') AS branch_rule_changes_near_merge,
    count(link) FILTER (governance_class = 'access') AS access_changes_near_merge,
    count(*) FILTER (link = 'direct') AS direct_changes,
    count(*) FILTER (link = 'heuristic') AS heuristic_changes,
    100 * direct_changes / nullif(direct_changes + heuristic_changes, 0) AS direct_percent
FROM (FROM merges UNION ALL BY NAME FROM changes)
GROUP BY event_day, repository_id
