-- uses: pull_request_deliveries
WITH known AS (
    FROM pull_request_deliveries
    WHERE event_type = 'pull_request' AND pull_request_id IS NOT NULL AND created_at IS NOT NULL
), counted AS (
    SELECT DISTINCT ON (pull_request_id) created_at, commits
    FROM known
    WHERE commits IS NOT NULL
    ORDER BY updated_at DESC, received_at DESC, delivery_id DESC
), sized AS (
    SELECT DISTINCT ON (pull_request_id) created_at, additions, deletions
    FROM known
    WHERE additions IS NOT NULL AND deletions IS NOT NULL
    ORDER BY updated_at DESC, received_at DESC, delivery_id DESC
)
SELECT created_at::DATE AS created_day, count(commits) AS prs_with_commits, count(additions) AS prs_with_size,
    avg(commits) AS avg_commits_per_pr, avg(additions) AS avg_lines_added, avg(deletions) AS avg_lines_deleted
FROM (FROM counted UNION ALL BY NAME FROM sized)
GROUP BY ALL
