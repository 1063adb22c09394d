-- uses: classified_events
SELECT event_day, organization_id, repository_id, risk_category, classification_version, count(*) AS events,
    count(DISTINCT action) AS distinct_actions, count(DISTINCT actor_id) AS distinct_actors
FROM classified_events
GROUP BY ALL
