-- uses: pull_request_deliveries
WITH merges AS (
    SELECT max(merged_at)::DATE AS merge_day, date_sub('second', min(created_at), max(merged_at)) / 3600 AS span
    FROM pull_request_deliveries
    WHERE event_type = 'pull_request' AND action = 'closed' AND merged
        AND pull_request_id IS NOT NULL AND merged_at IS NOT NULL
    GROUP BY pull_request_id
    HAVING min(created_at) <= max(merged_at)
)
SELECT merge_day, count(*) AS merged_pull_requests, quantile_disc(span, 0.5) AS median_hours,
    quantile_disc(span, 0.95) AS p95_hours
FROM merges
GROUP BY ALL
