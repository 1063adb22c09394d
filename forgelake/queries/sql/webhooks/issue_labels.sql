-- uses: deliveries
SELECT DISTINCT delivery_id,
    int_at[format('issue.labels[{}].id', place - 1)] AS label_id,
    text_at[format('issue.labels[{}].name', place - 1)] AS label_name,
    coalesce(int_at['issue.id'], int_at['issue_id']) AS issue_id, repository_id, event_at
FROM (SELECT *, generate_subscripts(list_at['issue.labels'], 1) AS place FROM deliveries WHERE event_family = 'issues')
WHERE label_id IS NOT NULL OR label_name IS NOT NULL
