-- uses: payload_fields
SELECT repository.full_name AS repository, text_at['workflow_run.name'] AS workflow,
    text_at['workflow_run.event'] AS trigger_event,
    coalesce(text_at['workflow_run.conclusion'], '(in progress)') AS conclusion, count(*) AS run_events
FROM webhook_deliveries LEFT JOIN payload_fields ON payload_sha256 = sha256(raw_payload)
WHERE event_type = 'workflow_run'
GROUP BY ALL
