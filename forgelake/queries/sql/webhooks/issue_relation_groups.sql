-- uses: deliveries
WITH RECURSIVE changes AS (
    SELECT list_sort([int_at['issue_id'], int_at['related_issue_id']]) AS pair,
        last(action ORDER BY event_at, received_at, delivery_id) AS last_action
    FROM deliveries
    WHERE event_type = 'issue_relates_to' AND action IN ('relates_to_added', 'relates_to_removed')
        AND int_at['issue_id'] <> int_at['related_issue_id']
    GROUP BY ALL
), linked AS (
    SELECT unnest(pair) AS issue_id, unnest(list_reverse(pair)) AS other
    FROM changes
    WHERE last_action = 'relates_to_added'
), reachable AS (
    FROM linked
    UNION
    SELECT reachable.issue_id, linked.other FROM reachable JOIN linked ON linked.issue_id = reachable.other
)
SELECT issue_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.issue_id = reachable.issue_id) AS links
FROM reachable
GROUP BY issue_id
