-- uses: audit_rows
SELECT event_timestamp, action, actor, organization, repository, operation_type, normalized_at, source_object_key
FROM audit_rows
ORDER BY event_timestamp DESC, recency DESC
LIMIT 100
