-- uses: delivery_rows
SELECT date_trunc('hour', received_at) AS received_hour, organization_login, event_type, action,
    count(*) AS deliveries, count(fault) AS faulty_deliveries, count(DISTINCT delivery_id) AS distinct_deliveries,
    count(DISTINCT repository_id) AS distinct_repositories, count(DISTINCT sender_id) AS distinct_senders,
    avg(strlen(raw_payload)) AS avg_payload_bytes, max(strlen(raw_payload)) AS max_payload_bytes
FROM delivery_rows
WHERE received_at IS NOT NULL
GROUP BY ALL
