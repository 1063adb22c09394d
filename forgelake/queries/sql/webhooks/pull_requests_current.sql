-- uses: pull_request_states
SELECT pull_request_id, delivery_id, action, repository_id, pull_request_number, title, state, draft, merged,
    author_id, additions, deletions, commits, created_at, updated_at, closed_at, merged_at
FROM pull_request_states
