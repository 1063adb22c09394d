-- uses: pull_request_deliveries
SELECT count(*) AS pull_requests_closed, round(avg(span) / 36) / 100 AS average_hours_open
FROM (
    SELECT date_sub('second', min(created_at), min(closed_at)) AS span
    FROM pull_request_deliveries
    WHERE event_type = 'pull_request' AND action = 'closed'
        AND pull_request_id IS NOT NULL AND created_at IS NOT NULL AND closed_at IS NOT NULL
    GROUP BY pull_request_id
)
