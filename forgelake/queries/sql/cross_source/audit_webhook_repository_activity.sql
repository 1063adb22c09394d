SELECT repository_id, max(repository) AS repository, count(*) FILTER (audited) AS audit_event_count,
    count(DISTINCT actor_id) AS audit_actor_count, count(*) FILTER (NOT audited) AS webhook_event_count
FROM (
    SELECT true AS audited, repository_id, actor_id FROM audit_records
    UNION ALL BY NAME
    SELECT false AS audited, repository.id AS repository_id, repository.full_name AS repository FROM webhook_deliveries
)
WHERE repository_id IS NOT NULL
GROUP BY ALL
