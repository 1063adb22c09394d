-- uses: pull_request_deliveries
WITH steps AS (
    SELECT *, event_type || ' ' || action || if(action = 'closed' AND merged, ' merged', '') AS step
    FROM pull_request_deliveries
    WHERE pull_request_id IS NOT NULL
), timed AS (
    SELECT *,
        CASE WHEN row_number() OVER (PARTITION BY pull_request_id, step ORDER BY event_at, delivery_id) = 1
            THEN date_sub('second', created_at, event_at)
        END AS waited
    FROM steps
)
SELECT event_at::DATE AS event_day, organization_id, repository_id,
    count(DISTINCT pull_request_id) FILTER (step = 'pull_request opened') AS opened,
    count(DISTINCT pull_request_id) FILTER (step = 'pull_request ready_for_review') AS marked_ready,
    count(DISTINCT pull_request_id) FILTER (step = 'pull_request closed merged') AS merged,
    count(DISTINCT pull_request_id) FILTER (step = 'pull_request closed') AS closed_unmerged,
    count(*) FILTER (step = 'pull_request_review submitted') AS reviews,
    count(*) FILTER (step = 'pull_request_review_comment created') AS review_comments,
    quantile_disc(waited, 0.5) FILTER (step = 'pull_request_review submitted' AND waited >= 0)
        AS median_seconds_to_first_review,
    quantile_disc(waited, 0.95) FILTER (step = 'pull_request_review submitted' AND waited >= 0)
        AS p95_seconds_to_first_review,
    quantile_disc(waited, 0.5) FILTER (step = 'pull_request closed merged' AND waited >= 0) AS median_seconds_to_merge,
    quantile_disc(waited, 0.95) FILTER (step = 'pull_request closed merged' AND waited >= 0) AS p95_seconds_to_merge
FROM timed
GROUP BY ALL
