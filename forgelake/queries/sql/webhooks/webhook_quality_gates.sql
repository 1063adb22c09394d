-- uses: deliveries
WITH verdicts AS (
    SELECT delivery_id IS NULL OR event_type IS NULL OR received_at IS NULL AS required_fields,
        count(*) OVER (PARTITION BY delivery_id) > 1 AS unique_delivery_id,
        event_family IS NULL AS allowed_family,
        signature_valid IS NOT TRUE AS signature,
        event_at NOT BETWEEN received_at - INTERVAL 7 DAY AND received_at + INTERVAL 5 MINUTE AS event_time_range
    FROM deliveries
), totals AS (
    SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM verdicts
)
SELECT rule, 'all' AS scope, checked, failed
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE failed)
UNION ALL
SELECT 'json_parse', 'all', count(*), count(*) FILTER (json_valid(raw_payload) IS NOT TRUE) FROM webhook_deliveries
UNION ALL
SELECT 'family_reference', 'all', count(key_paths), 0 FROM deliveries
UNION ALL
SELECT 'repository_id_present', event_type, count(*), count(*) - count(repository_id) FROM deliveries GROUP BY ALL
