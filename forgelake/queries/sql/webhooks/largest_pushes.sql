-- uses: payload_fields
SELECT DISTINCT object_path, row_index, repository.full_name AS repository, sender.login AS sender,
    text_at['ref'] AS git_ref, coalesce(len(list_at['commits']), 0) AS commit_count, text_at['compare'] AS compare_url
FROM webhook_deliveries LEFT JOIN payload_fields ON payload_sha256 = sha256(raw_payload)
WHERE event_type = 'push'
ORDER BY commit_count DESC, object_path, row_index
LIMIT 100
