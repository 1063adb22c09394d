-- uses: deliveries
WITH elements AS (
    SELECT *, generate_subscripts(list_at['commits'], 1)::INT AS position FROM deliveries WHERE event_type = 'push'
), placed AS (
    SELECT *, format('commits[{}].', position - 1) AS element FROM elements
)
SELECT delivery_id, text_at[element || 'id'] AS commit_sha, position, repository_id, text_at['ref'] AS ref,
    text_at[element || 'message'] AS message, time_at[element || 'timestamp'] AS committed_at,
    flag_at[element || 'distinct'] AS is_distinct, text_at[element || 'author.username'] AS author_login
FROM placed
WHERE commit_sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id, commit_sha ORDER BY position) = 1
