-- uses: deliveries, audit_events
SELECT repository_id,
    any_value(name ORDER BY seen_at DESC, name DESC) AS repository_full_name,
    any_value(organization_id ORDER BY seen_at DESC, organization_id DESC) AS organization_id,
    any_value(visibility ORDER BY seen_at DESC, visibility DESC) AS visibility,
    any_value(archived ORDER BY seen_at DESC, archived DESC) AS archived,
    min(seen_at) AS first_observed_at, max(seen_at) AS last_observed_at, count(DISTINCT name) AS names
FROM (
    SELECT repository_id, event_at AS seen_at, repository_full_name AS name, organization_id,
        repository_visibility AS visibility, flag_at['repository.archived'] AS archived
    FROM deliveries
    UNION ALL BY NAME
    SELECT repository_id, event_timestamp AS seen_at, repository AS name, organization_id FROM audit_events
)
WHERE repository_id IS NOT NULL
GROUP BY ALL
