-- uses: deliveries
WITH elements AS (
    SELECT *, generate_subscripts(list_at['pull_request.requested_reviewers'], 1) AS place
    FROM deliveries
    WHERE event_family = 'pull_requests'
), placed AS (
    SELECT *, format('pull_request.requested_reviewers[{}].', place - 1) AS element FROM elements
)
SELECT delivery_id, int_at[element || 'id'] AS reviewer_id, text_at[element || 'login'] AS reviewer_login,
    text_at[element || 'type'] AS reviewer_type, int_at['pull_request.id'] AS pull_request_id, repository_id, event_at
FROM placed
WHERE reviewer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id, reviewer_id ORDER BY place) = 1
