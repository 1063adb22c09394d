-- uses: issue_deliveries
SELECT delivery_id, event_at, repository_full_name, issue_id, related_issue_id, action, issue_field_json,
    issue_field_value_json, changes_json
FROM issue_deliveries
WHERE event_type = 'issue_relates_to' OR action IN ('field_added', 'field_removed')
