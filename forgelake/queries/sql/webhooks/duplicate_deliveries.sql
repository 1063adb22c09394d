SELECT id AS delivery_id, count(*) AS occurrence_count, count(DISTINCT raw_payload) AS payload_versions,
    count(DISTINCT object_path) AS files
FROM webhook_deliveries
GROUP BY id
HAVING count(*) > 1
