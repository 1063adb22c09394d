-- uses: latest_audit_copies
SELECT normalized_at::DATE AS ingest_day, count(*) AS events,
    quantile_disc(date_sub('second', event_timestamp, normalized_at), 0.5) / 60 AS median_minutes,
    quantile_disc(date_sub('second', event_timestamp, normalized_at), 0.95) / 60 AS p95_minutes
FROM latest_audit_copies
WHERE normalized_at >= event_timestamp
GROUP BY ALL
