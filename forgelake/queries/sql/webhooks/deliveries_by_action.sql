SELECT event_type, if(action <> '', action, '(none)') AS action, count(*) AS delivery_count
FROM webhook_deliveries
GROUP BY ALL
