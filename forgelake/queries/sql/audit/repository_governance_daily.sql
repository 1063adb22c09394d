-- uses: classified_events
SELECT event_day, organization_id, repository_id,
    count(*) FILTER (governance_class = 'access') AS access_changes,
    count(*) FILTER (governance_class = 'branch_rules') AS branch_rule_changes,
    count(*) FILTER (governance_class = 'secrets') AS secret_changes,
    count(*) FILTER (governance_class = 'visibility') AS visibility_changes,
    count(*) FILTER (governance_class = 'security_control') AS security_control_changes,
    count(DISTINCT actor_id) AS administrative_actors
FROM classified_events
WHERE repository_id IS NOT NULL AND governance_class IS NOT NULL
GROUP BY ALL
