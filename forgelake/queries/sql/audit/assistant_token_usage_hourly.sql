-- uses: assistant_rows
WITH responses AS (
    SELECT *, count(*) OVER response AS copies, count(DISTINCT payload_sha256) OVER response AS payloads
    FROM assistant_rows
    WHERE assistant_record_type = 'response' AND event_id IS NOT NULL
    WINDOW response AS (PARTITION BY event_id)
    QUALIFY recency = max(recency) OVER response
)
SELECT date_trunc('hour', event_timestamp) AS event_hour, endpoint, model, count(*) AS response_count,
    count(DISTINCT user_id) AS distinct_users,
    sum(input_tokens)::BIGINT AS input_tokens,
    sum(output_tokens)::BIGINT AS output_tokens,
    sum(cache_creation_input_tokens)::BIGINT AS cache_creation_input_tokens,
    sum(cache_read_input_tokens)::BIGINT AS cache_read_input_tokens,
    sum(thinking_tokens)::BIGINT AS thinking_tokens,
    sum(copies - 1)::BIGINT AS duplicate_deliveries,
    count(*) FILTER (payloads > 1) AS integrity_conflicts
FROM responses
WHERE usage_complete
GROUP BY ALL
