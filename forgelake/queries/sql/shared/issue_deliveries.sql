-- uses: deliveries
SELECT delivery.*,
    coalesce(int_at['issue.id'], int_at['issue_id']) AS issue_id,
    int_at['issue.number'] AS issue_number,
    text_at['issue.title'] AS title,
    text_at['issue.state'] AS state,
    text_at['issue.state_reason'] AS state_reason,
    flag_at['issue.locked'] AS locked,
    int_at['issue.user.id'] AS author_id,
    text_at['issue.user.login'] AS author_login,
    text_at['issue.author_association'] AS author_association,
    int_at['issue.type.id'] AS issue_type_id,
    text_at['issue.type.name'] AS issue_type_name,
    int_at['related_issue_id'] AS related_issue_id,
    json_at['issue_field'] AS issue_field_json,
    json_at['issue_field_value'] AS issue_field_value_json,
    json_at['changes'] AS changes_json,
    int_at['issue.comments'] AS comments,
    time_at['issue.created_at'] AS created_at,
    time_at['issue.updated_at'] AS updated_at,
    time_at['issue.closed_at'] AS closed_at
FROM deliveries
WHERE event_family = 'issues'
