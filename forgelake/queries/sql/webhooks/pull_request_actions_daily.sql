-- uses: pull_request_deliveries
SELECT event_at::DATE AS event_day, organization_login, repository_full_name,
    count(*) FILTER (action = 'opened') AS opened,
    count(*) FILTER (action = 'closed' AND merged) AS merged,
    count(*) FILTER (action = 'closed' AND NOT coalesce(merged, false)) AS closed_unmerged
FROM pull_request_deliveries
WHERE event_type = 'pull_request'
GROUP BY ALL
