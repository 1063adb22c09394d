-- uses: payload_fields
SELECT id AS delivery_id, repository.full_name AS repository, action, sender.login AS sender,
    int_at['pull_request.number'] AS pull_request_number, text_at['pull_request.title'] AS title,
    time_at['pull_request.created_at'] AS created_at, time_at['pull_request.closed_at'] AS closed_at,
    flag_at['pull_request.merged'] AS merged, text_at['pull_request.html_url'] AS url
FROM webhook_deliveries LEFT JOIN payload_fields ON payload_sha256 = sha256(raw_payload)
WHERE event_type = 'pull_request'
