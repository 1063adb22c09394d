-- uses: audit_events
SELECT document_id AS event_key, document_id, event_timestamp AS event_at, action, action_category, action_name,
    actor_id, actor AS actor_login, organization_id, organization AS organization_login, repository_id,
    repository AS repository_full_name, user_id AS subject_user_id, user_login AS subject_user_login, pull_request_id,
    workflow_run_id, request_id, source_ip, payload_sha256, raw_payload, source_object_key, schema_version,
    normalized_at, copies
FROM audit_events
