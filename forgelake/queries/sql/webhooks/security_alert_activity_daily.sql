-- uses: alert_deliveries
SELECT event_at::DATE AS event_day, organization_id, alert_kind, action, state, severity, count(*) AS transitions,
    count(DISTINCT repository_id || '#' || alert_number) AS alerts, count(DISTINCT repository_id) AS repositories
FROM alert_deliveries
GROUP BY ALL
