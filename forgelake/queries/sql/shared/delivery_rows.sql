-- uses: payload_fields
-- Every bronze row with its delivery fields and its first fault.
WITH described AS (
    SELECT nullif(trim(id, ' '), '') AS delivery_id,
        lower(nullif(trim(event_type, ' '), '')) AS event_type,
        coalesce(nullif(trim(action, ' '), ''), text_at['action']) AS action,
        try_cast(year || '-' || month || '-' || day AS DATE) AS arrival_day,
        coalesce(epoch_ms(received_at_epoch_ms), timezone('UTC', object_modified_at), arrival_day) AS received_at,
        CASE
            WHEN received_at_epoch_ms IS NOT NULL THEN 'millisecond'
            WHEN object_modified_at IS NOT NULL THEN 'object_modified'
            ELSE 'day'
        END AS received_at_precision,
        int_at['organization.id'] AS organization_id, text_at['organization.login'] AS organization_login,
        int_at['enterprise.id'] AS enterprise_id, text_at['enterprise.slug'] AS enterprise_slug,
        int_at['repository.id'] AS repository_id, text_at['repository.full_name'] AS repository_full_name,
        text_at['repository.visibility'] AS repository_visibility,
        int_at['sender.id'] AS sender_id, text_at['sender.login'] AS sender_login,
        CASE
            WHEN signature_valid THEN 'signature_valid'
            ELSE coalesce(nullif(trim(trust_state, ' '), ''), 'legacy_unverified')
        END AS trust_state,
        signature_valid, 1 AS payload_version, sha256(raw_payload) AS payload_sha256, raw_payload,
        object_path AS bronze_object_path, row_index, text_at, int_at, flag_at, time_at, json_at, list_at
    FROM webhook_deliveries LEFT JOIN payload_fields AS fields ON fields.payload_sha256 = sha256(raw_payload)
)
SELECT *,
    CASE
        WHEN event_type IN ('workflow_run', 'workflow_job', 'check_run', 'check_suite', 'workflow_dispatch')
            THEN 'actions'
        WHEN event_type = 'push' THEN 'pushes'
        WHEN event_type IN ('pull_request', 'pull_request_review', 'pull_request_review_comment') THEN 'pull_requests'
        WHEN event_type IN ('issues', 'issue_comment', 'issue_relates_to') THEN 'issues'
        WHEN event_type IN ('code_scanning_alert', 'dependabot_alert', 'secret_scanning_alert') THEN 'security_alerts'
        WHEN event_type IN ('member', 'membership', 'organization', 'organization_block', 'repository',
            'repository_import', 'team', 'team_add') THEN 'organization_activity'
        ELSE 'other'
    END AS event_family,
    CASE
        WHEN event_type = 'workflow_run'
            THEN ['workflow_run.updated_at', 'workflow_run.run_started_at', 'workflow_run.created_at']
        WHEN event_type = 'workflow_job'
            THEN ['workflow_job.completed_at', 'workflow_job.started_at', 'workflow_job.created_at']
        WHEN event_type = 'check_run' THEN ['check_run.completed_at', 'check_run.started_at']
        WHEN event_type = 'check_suite' THEN ['check_suite.updated_at', 'check_suite.created_at']
        WHEN event_type = 'push' THEN ['head_commit.timestamp', 'repository.pushed_at']
        WHEN event_type = 'pull_request' THEN ['pull_request.updated_at', 'pull_request.created_at']
        WHEN event_type = 'pull_request_review'
            THEN ['review.submitted_at', 'pull_request.updated_at', 'pull_request.created_at']
        WHEN event_type = 'pull_request_review_comment'
            THEN ['comment.updated_at', 'comment.created_at', 'pull_request.updated_at']
        WHEN event_type = 'issue_comment' THEN ['comment.updated_at', 'comment.created_at', 'issue.updated_at']
        WHEN event_family = 'issues' THEN ['issue.updated_at', 'issue.created_at']
        WHEN event_family = 'security_alerts' THEN ['alert.updated_at', 'alert.created_at']
        WHEN event_type = 'release' THEN ['release.published_at', 'release.created_at']
        ELSE ['updated_at', 'created_at']
    END AS time_paths,
    coalesce(time_at[time_paths[1]], time_at[time_paths[2]], time_at[time_paths[3]], received_at) AS event_at,
    CASE
        WHEN event_type IN ('workflow_run', 'workflow_job') THEN [event_type || '.id']
        WHEN event_family = 'pushes' THEN ['ref']
        WHEN event_family = 'pull_requests' THEN ['pull_request.id']
        WHEN event_family = 'issues' THEN ['issue.id', 'issue_id']
        WHEN event_family = 'security_alerts' THEN ['alert.number']
        WHEN event_family = 'organization_activity'
            THEN ['member.id', 'membership.user.id', 'blocked_user.id', 'team.id', 'repository.id', 'organization.id']
    END AS key_paths,
    CASE
        WHEN delivery_id IS NULL THEN 'missing_delivery_id'
        WHEN event_type IS NULL THEN 'missing_event_type'
        WHEN raw_payload IS NULL THEN 'missing_raw_payload'
        WHEN NOT json_valid(raw_payload) THEN 'invalid_json'
        WHEN received_at IS NULL THEN 'missing_received_at'
        WHEN NOT signature_valid THEN 'invalid_signature'
        WHEN list_count([text_at[path] FOR path IN key_paths]) = 0 THEN 'missing_family_domain_key'
    END AS fault
FROM described
