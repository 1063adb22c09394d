-- uses: audit_rows
SELECT action_category, count(*) AS event_count, avg(latency) AS avg_latency_seconds,
    quantile_disc(latency, 0.5) AS median_latency_seconds, quantile_disc(latency, 0.95) AS p95_latency_seconds,
    max(latency) AS max_latency_seconds
FROM (SELECT action_category, date_sub('second', event_timestamp, normalized_at) AS latency FROM audit_rows)
GROUP BY ALL
