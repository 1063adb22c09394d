-- uses: audit_rows
SELECT date_trunc('hour', event_timestamp) AS event_hour, action_category, count(*) AS event_count,
    count(DISTINCT actor_id) AS distinct_actors, count(DISTINCT repository_id) AS distinct_repositories
FROM audit_rows
GROUP BY ALL
