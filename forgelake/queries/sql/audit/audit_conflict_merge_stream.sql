-- uses: audit_rows
SELECT document_id AS event_key, event_timestamp AS event_at, action, actor_id, repository_id, payload_sha256,
    normalized_at, count(DISTINCT payload_sha256) OVER (PARTITION BY document_id) > 1 AS integrity_conflict
FROM audit_rows
WHERE record_family = 'audit'
QUALIFY row_number() OVER (
    PARTITION BY document_id ORDER BY normalized_at, source_object_key, source_record_index, source_object_version
) = 1
