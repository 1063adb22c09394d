-- uses: audit_rows
WITH copies AS (
    SELECT *, date_trunc('week', normalized_at) AS run,
        count(DISTINCT payload_sha256) OVER (PARTITION BY document_id, date_trunc('week', normalized_at)) AS in_run,
        count(DISTINCT payload_sha256) OVER document > 1 AS integrity_conflict,
        count(*) OVER document AS copies
    FROM audit_rows
    WHERE record_family = 'audit' AND action <> ''
    WINDOW document AS (PARTITION BY document_id)
)
SELECT document_id AS event_key, document_id, event_timestamp AS event_at, action, action_category, action_name,
    actor_id, actor AS actor_login, organization_id, organization AS organization_login, repository_id,
    repository AS repository_full_name, user_id AS subject_user_id, user_login AS subject_user_login, pull_request_id,
    workflow_run_id, request_id, source_ip, payload_sha256, raw_payload, source_object_key, schema_version,
    normalized_at, copies, integrity_conflict
FROM copies
WHERE in_run = 1
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY run, recency DESC) = 1
