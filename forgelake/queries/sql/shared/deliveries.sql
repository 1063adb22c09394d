-- uses: judged_rows
-- The canonical deliveries. The struct ``delivery`` holds the columns that all family tables share.
SELECT *,
    struct_pack(delivery_id, event_type, action, received_at, event_at, organization_id, organization_login,
        enterprise_id, enterprise_slug, repository_id, repository_full_name, sender_id, sender_login,
        payload_version, payload_sha256, bronze_object_path) AS delivery
FROM judged_rows
WHERE outcome = 'canonical'
