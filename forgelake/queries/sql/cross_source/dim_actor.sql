-- uses: deliveries, audit_events
SELECT actor_id,
    any_value(login ORDER BY seen_at DESC, login DESC) AS login,
    any_value(actor_type ORDER BY seen_at DESC, actor_type DESC) AS actor_type,
    count(*) FILTER (actor_type = 'Bot' OR actor_is_bot) > 0 AS is_bot,
    min(seen_at) AS first_observed_at, max(seen_at) AS last_observed_at
FROM (
    SELECT sender_id AS actor_id, event_at AS seen_at, sender_login AS login, text_at['sender.type'] AS actor_type
    FROM deliveries
    UNION ALL BY NAME
    SELECT actor_id, event_timestamp AS seen_at, actor AS login, actor_is_bot FROM audit_events
)
WHERE actor_id IS NOT NULL
GROUP BY ALL
