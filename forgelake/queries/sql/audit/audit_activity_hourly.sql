-- uses: audit_documents
SELECT date_trunc('hour', event_timestamp) AS event_hour, business_id, organization_id, action,
    count(*) FILTER (sound) AS events,
    coalesce(sum(copies - 1) FILTER (sound), 0)::BIGINT AS duplicate_deliveries,
    count(*) FILTER (NOT sound) AS integrity_conflicts,
    count(DISTINCT actor_id) FILTER (sound) AS distinct_actors,
    count(DISTINCT repository_id) FILTER (sound) AS distinct_repositories,
    count(DISTINCT source_ip) FILTER (sound) AS distinct_source_ips,
    count(*) FILTER (sound AND actor_is_bot) AS bot_events,
    count(programmatic_access_type) FILTER (sound) AS programmatic_events,
    quantile_disc(delay, 0.5) FILTER (sound AND normalized_at >= event_timestamp) AS median_lag_seconds,
    quantile_disc(delay, 0.95) FILTER (sound AND normalized_at >= event_timestamp) AS p95_lag_seconds
FROM (SELECT *, date_sub('second', event_timestamp, normalized_at) AS delay FROM audit_documents)
GROUP BY ALL
