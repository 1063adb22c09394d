-- uses: deliveries
SELECT delivery_id, event_type, action, event_family, received_at, received_at_precision, event_at,
    organization_id, organization_login, enterprise_id, enterprise_slug, repository_id, repository_full_name,
    repository_visibility, sender_id, sender_login, trust_state, signature_valid, payload_version, payload_sha256,
    raw_payload, bronze_object_path
FROM deliveries
