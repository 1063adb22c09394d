WITH objectives(source, objective_seconds) AS (
    VALUES ('webhook_deliveries', 1800::BIGINT), ('audit_records', 1800), ('billing_envelopes', 93600),
        ('usage_envelopes', 93600), ('license_pages', 93600), ('seat_snapshots', 93600)
), arrivals(source, arrived_at) AS (
    SELECT 'webhook_deliveries', coalesce(timezone('UTC', epoch_ms(received_at_epoch_ms)), object_modified_at)
    FROM webhook_deliveries
    UNION ALL SELECT 'audit_records', normalized_at FROM audit_records
    UNION ALL SELECT 'billing_envelopes', object_modified_at FROM billing_envelopes
    UNION ALL SELECT 'usage_envelopes', object_modified_at FROM usage_envelopes
    UNION ALL SELECT 'license_pages', collected_at FROM license_pages
    UNION ALL SELECT 'seat_snapshots', snapshot_at FROM seat_snapshots
)
SELECT source,
    timezone('UTC', max(arrived_at) FILTER (arrived_at <= TIMESTAMPTZ '2026-10-01 00:00:00Z')) AS last_arrival_at,
    objective_seconds,
    date_sub('second', last_arrival_at, TIMESTAMP '2026-10-01') AS silent_seconds,
    coalesce(silent_seconds <= objective_seconds, false) AS is_fresh
FROM objectives LEFT JOIN arrivals USING (source)
GROUP BY source, objective_seconds
