-- uses: monthly_events
SELECT delivery_id, event_type, action, event_family, received_at, event_at, repository_id, payload_sha256,
    bronze_object_path
FROM monthly_events
