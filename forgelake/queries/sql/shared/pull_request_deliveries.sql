-- uses: deliveries
SELECT delivery.*,
    int_at['pull_request.id'] AS pull_request_id,
    int_at['pull_request.number'] AS pull_request_number,
    text_at['pull_request.title'] AS title,
    text_at['pull_request.state'] AS state,
    flag_at['pull_request.draft'] AS draft,
    flag_at['pull_request.locked'] AS locked,
    flag_at['pull_request.merged'] AS merged,
    int_at['pull_request.user.id'] AS author_id,
    text_at['pull_request.user.login'] AS author_login,
    text_at['pull_request.author_association'] AS author_association,
    text_at['pull_request.base.ref'] AS base_ref,
    text_at['pull_request.head.ref'] AS head_ref,
    text_at['pull_request.head.sha'] AS head_sha,
    text_at['pull_request.merge_commit_sha'] AS merge_commit_sha,
    int_at['pull_request.additions'] AS additions,
    int_at['pull_request.deletions'] AS deletions,
    int_at['pull_request.changed_files'] AS changed_files,
    int_at['pull_request.commits'] AS commits,
    int_at['pull_request.comments'] AS comments,
    int_at['pull_request.review_comments'] AS review_comments,
    time_at['pull_request.created_at'] AS created_at,
    time_at['pull_request.updated_at'] AS updated_at,
    time_at['pull_request.closed_at'] AS closed_at,
    time_at['pull_request.merged_at'] AS merged_at
FROM deliveries
WHERE event_family = 'pull_requests'
