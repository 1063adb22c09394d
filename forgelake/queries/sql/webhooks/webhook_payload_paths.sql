-- uses: delivery_rows
WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS delivery, count(*) OVER (PARTITION BY event_type) AS type_deliveries,
        event_type, received_at, raw_payload
    FROM delivery_rows
    WHERE CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END
), nodes AS (
    SELECT delivery, type_deliveries, event_type, received_at, node.type,
        replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path
    FROM used, json_tree(raw_payload) AS node
)
SELECT event_type, path, count(*) AS occurrences,
    count(*) FILTER (type = 'NULL') AS null_values,
    count(*) FILTER (type = 'VARCHAR') AS string_values,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (type = 'BOOLEAN') AS boolean_values,
    count(*) FILTER (type = 'OBJECT') AS object_values,
    count(*) FILTER (type = 'ARRAY') AS array_values,
    count(DISTINCT delivery) AS deliveries, type_deliveries,
    (type_deliveries - count(DISTINCT delivery) FILTER (type <> 'NULL')) / type_deliveries AS null_rate,
    min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM nodes
WHERE path <> '$'
GROUP BY event_type, path, type_deliveries
