-- uses: deliveries
SELECT delivery.*,
    int_at['workflow_job.id'] AS workflow_job_id,
    int_at['workflow_job.run_id'] AS workflow_run_id,
    text_at['workflow_job.workflow_name'] AS workflow_name,
    text_at['workflow_job.name'] AS job_name,
    text_at['workflow_job.status'] AS status,
    text_at['workflow_job.conclusion'] AS conclusion,
    text_at['workflow_job.head_branch'] AS head_branch,
    text_at['workflow_job.head_sha'] AS head_sha,
    text_at['workflow_job.runner_name'] AS runner_name,
    int_at['workflow_job.runner_group_id'] AS runner_group_id,
    text_at['workflow_job.runner_group_name'] AS runner_group_name,
    list_at['workflow_job.labels'] AS runner_labels,
    time_at['workflow_job.created_at'] AS created_at,
    time_at['workflow_job.started_at'] AS started_at,
    time_at['workflow_job.completed_at'] AS completed_at
FROM deliveries
WHERE event_type = 'workflow_job'
