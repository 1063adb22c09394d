-- Audit bronze in UTC. Of any two rows, the later copy has the greater ``recency``.
SELECT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', normalized_at) AS normalized_at),
    row_number() OVER (
        ORDER BY normalized_at, source_object_key, source_record_index, source_object_version NULLS FIRST
    ) AS recency
FROM audit_records
