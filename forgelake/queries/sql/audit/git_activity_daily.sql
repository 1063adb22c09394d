-- uses: audit_events
WITH daily AS (
    SELECT event_day, organization_id, repository_id, split_part(action, '.', 2) AS operation, count(*) AS events,
        count(DISTINCT actor_id) AS distinct_actors, count(DISTINCT source_ip) AS distinct_source_ips,
        count(*) FILTER (protocol = 'http') AS http_events, count(*) FILTER (protocol = 'ssh') AS ssh_events
    FROM (SELECT *, trim(try(raw_payload ->> '$.transport_protocol_name'), ' ') AS protocol FROM audit_events)
    WHERE action IN ('git.clone', 'git.fetch', 'git.push')
    GROUP BY ALL
), compared AS (
    SELECT *, events - http_events - ssh_events AS other_events,
        (
            SELECT coalesce(sum(earlier.events), 0) / 28
            FROM daily AS earlier
            WHERE earlier.organization_id IS NOT DISTINCT FROM daily.organization_id
                AND earlier.repository_id IS NOT DISTINCT FROM daily.repository_id
                AND earlier.operation = daily.operation
                AND daily.event_day - earlier.event_day BETWEEN 1 AND 28
        ) AS baseline
    FROM daily
)
SELECT *, events / nullif(baseline, 0) AS volume_ratio FROM compared
