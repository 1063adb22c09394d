SELECT repository.full_name AS repository, count(*) AS delivery_count, count(DISTINCT sender.login) AS distinct_senders,
    count(*) FILTER (event_type = 'pull_request') AS pull_request_events,
    count(*) FILTER (event_type = 'push') AS push_events
FROM webhook_deliveries
WHERE repository.full_name IS NOT NULL
GROUP BY 1
ORDER BY delivery_count DESC, 1
LIMIT 25
