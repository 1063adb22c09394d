-- uses: deliveries
SELECT delivery.*,
    text_at['ref'] AS ref,
    text_at['before'] AS before_sha,
    text_at['after'] AS after_sha,
    text_at['base_ref'] AS base_ref,
    flag_at['created'] AS created,
    flag_at['deleted'] AS deleted,
    flag_at['forced'] AS forced,
    text_at['compare'] AS compare_url,
    text_at['head_commit.id'] AS head_commit_sha,
    time_at['head_commit.timestamp'] AS head_commit_timestamp,
    text_at['pusher.name'] AS pusher_name,
    int_at['size'] AS commit_count,
    int_at['distinct_size'] AS distinct_commit_count
FROM deliveries
WHERE event_type = 'push'
