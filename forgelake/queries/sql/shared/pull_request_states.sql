-- uses: pull_request_deliveries
SELECT * FROM pull_request_deliveries
WHERE event_type = 'pull_request' AND pull_request_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pull_request_id ORDER BY updated_at DESC, received_at DESC, delivery_id DESC
) = 1
