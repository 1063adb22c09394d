-- uses: audit_rows
SELECT document_id AS event_key, payload_sha256, coalesce(action, '') <> '' AS has_action, source_bucket, normalized_at,
    source_object_key, source_record_index, source_object_version, count(*) AS bronze_rows
FROM audit_rows
WHERE record_family = 'audit'
GROUP BY ALL
