-- uses: audit_rows
SELECT document_id, count(*) AS occurrence_count, count(DISTINCT source_object_key) AS source_object_count,
    count(DISTINCT payload_sha256) AS payload_versions, payload_versions > 1 AS integrity_conflict,
    min(normalized_at) AS first_normalized_at, max(normalized_at) AS last_normalized_at
FROM audit_rows
GROUP BY document_id
HAVING count(*) > 1
