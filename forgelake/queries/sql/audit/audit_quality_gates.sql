-- uses: audit_events
SELECT 'action_present' AS rule, 'all' AS scope, count(*) AS checked, count(*) - count(nullif(action, '')) AS failed
FROM audit_rows WHERE record_family = 'audit'
UNION ALL
SELECT 'json_parse', 'all', count(*), count(*) FILTER (NOT json_valid(raw_payload))
FROM audit_rows WHERE record_family = 'audit'
UNION ALL
SELECT 'payload_conflict', 'all', count(*), count(*) FILTER (NOT sound) FROM audit_documents
UNION ALL
SELECT 'unique_event_key', 'all', count(*), count(*) - count(DISTINCT document_id) FROM audit_events
UNION ALL
SELECT 'event_time_range', 'all', count(*),
    count(*) FILTER (event_timestamp NOT BETWEEN normalized_at - INTERVAL 7 DAY AND normalized_at + INTERVAL 5 MINUTE)
FROM audit_events
UNION ALL
SELECT 'repository_id_present', coalesce(action_category, 'Uncategorized'), count(*), count(*) - count(repository_id)
FROM audit_events
GROUP BY ALL
