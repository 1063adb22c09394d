-- uses: alert_deliveries
SELECT delivery_id, event_at, alert_kind, repository_full_name, alert_number, action, state, severity, resolution,
    dependency_package, dependency_version_requirement
FROM alert_deliveries
