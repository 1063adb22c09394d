-- uses: current_records
SELECT record_key AS user_usage_key, report_day, user_id, user_login,
    flag_at['client_telemetry_present'] AS client_telemetry_present,
    list_at['usage_metrics_requirements.unmet'] AS below_minimum_components,
    list_at['usage_metrics_requirements.unknown'] AS unknown_components
FROM current_records
WHERE report_type = 'users' AND (client_telemetry_present = false OR len(below_minimum_components) > 0)
