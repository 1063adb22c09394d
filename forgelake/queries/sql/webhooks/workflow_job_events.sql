-- uses: payload_fields
SELECT id AS delivery_id, repository.id AS repository_id, repository.full_name AS repository_full_name,
    sender.id AS sender_id, sender.login AS sender_login, action, text_at['organization.login'] AS organization_login,
    time_at['workflow_job.created_at'] AS created_at, int_at['workflow_job.id'] AS workflow_job_id,
    int_at['workflow_job.run_id'] AS workflow_run_id, text_at['workflow_job.name'] AS job_name,
    text_at['workflow_job.status'] AS status, text_at['workflow_job.conclusion'] AS conclusion,
    list_at['workflow_job.labels'] AS runner_labels
FROM webhook_deliveries LEFT JOIN payload_fields ON payload_sha256 = sha256(raw_payload)
WHERE event_type = 'workflow_job'
