-- uses: latest_audit_copies
SELECT DISTINCT normalized_at::DATE AS ingest_day, coalesce(operation_type, 'Unspecified') AS operation,
    count(*) OVER (PARTITION BY ingest_day, operation) AS events,
    count(*) OVER (PARTITION BY ingest_day) AS day_events,
    count(DISTINCT actor) OVER (PARTITION BY ingest_day) AS day_distinct_actors
FROM latest_audit_copies
