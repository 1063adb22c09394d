-- uses: deliveries
SELECT delivery.*,
    int_at['workflow_run.id'] AS workflow_run_id,
    int_at['workflow_run.workflow_id'] AS workflow_id,
    text_at['workflow_run.name'] AS workflow_name,
    text_at['workflow_run.display_title'] AS display_title,
    int_at['workflow_run.run_number'] AS run_number,
    try_cast(int_at['workflow_run.run_attempt'] AS INT) AS run_attempt,
    text_at['workflow_run.event'] AS workflow_event,
    text_at['workflow_run.status'] AS status,
    text_at['workflow_run.conclusion'] AS conclusion,
    text_at['workflow_run.head_branch'] AS head_branch,
    text_at['workflow_run.head_sha'] AS head_sha,
    int_at['workflow_run.actor.id'] AS actor_id,
    text_at['workflow_run.actor.login'] AS actor_login,
    int_at['workflow_run.triggering_actor.id'] AS triggering_actor_id,
    text_at['workflow_run.triggering_actor.login'] AS triggering_actor_login,
    time_at['workflow_run.created_at'] AS created_at,
    time_at['workflow_run.run_started_at'] AS run_started_at,
    time_at['workflow_run.updated_at'] AS updated_at
FROM deliveries
WHERE event_type = 'workflow_run'
