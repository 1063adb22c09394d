SELECT request_method, route, status_code, count(*) AS request_count, count(DISTINCT actor_id) AS distinct_actors
FROM audit_records
WHERE action = 'api.request'
GROUP BY ALL
