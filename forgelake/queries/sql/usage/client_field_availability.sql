-- uses: current_records
SELECT enterprise_id, report_day, json_at['totals_by_client'] IS NOT NULL AS client_field_available,
    len(list_at['totals_by_client'])::INT AS client_count
FROM current_records
WHERE report_type = 'enterprise'
