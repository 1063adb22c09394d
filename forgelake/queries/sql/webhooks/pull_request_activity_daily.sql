-- uses: pull_request_deliveries
WITH changes AS (
    FROM pull_request_deliveries WHERE event_type = 'pull_request'
), activities AS (
    SELECT created_at AS happened_at, pull_request_id AS opened FROM changes WHERE action = 'opened'
    UNION ALL BY NAME
    SELECT merged_at AS happened_at, pull_request_id AS landed FROM changes WHERE action = 'closed' AND merged
    UNION ALL BY NAME
    SELECT closed_at AS happened_at, pull_request_id AS dropped FROM changes WHERE action = 'closed' AND NOT merged
)
SELECT happened_at::DATE AS activity_day, count(DISTINCT opened) AS opened, count(DISTINCT landed) AS merged,
    count(DISTINCT dropped) AS closed_unmerged
FROM activities
WHERE happened_at IS NOT NULL
GROUP BY ALL
