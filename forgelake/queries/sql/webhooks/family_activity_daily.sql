-- uses: deliveries
SELECT event_at::DATE AS event_day, event_family, count(*) AS deliveries,
    count(DISTINCT repository_id) AS repositories, count(DISTINCT sender_id) AS senders
FROM deliveries
GROUP BY ALL
