-- uses: audit_rows
WITH bodies AS (
    SELECT *, CASE WHEN try(json_type(raw_payload, '$.body')) = 'VARCHAR' THEN raw_payload ->> '$.body' END AS body
    FROM audit_rows
    WHERE record_family = 'assistant_usage'
), sides AS (
    SELECT *,
        CASE WHEN assistant_record_type = 'request' AND json_valid(body) THEN body END AS request,
        CASE WHEN assistant_record_type = 'response' THEN body END AS response
    FROM bodies
)
SELECT *,
    coalesce(
        nullif(trim(request ->> '$.model', ' '), ''), regexp_extract_all(response, '"model"\s*:\s*"([^"]+)"', 1)[1]
    ) AS model,
    try_cast(request ->> '$.max_tokens' AS BIGINT) AS requested_max_tokens,
    CASE WHEN json_type(request, '$.messages') = 'ARRAY' THEN json_array_length(request, '$.messages')::INT END
        AS request_message_count,
    CASE WHEN json_type(request, '$.tools') = 'ARRAY' THEN json_array_length(request, '$.tools')::INT END
        AS request_tool_count,
    try_cast(regexp_extract_all(response, '"input_tokens"\s*:\s*(\d+)', 1)[-1] AS BIGINT) AS input_tokens,
    try_cast(regexp_extract_all(response, '"output_tokens"\s*:\s*(\d+)', 1)[-1] AS BIGINT) AS output_tokens,
    try_cast(regexp_extract_all(response, '"cache_creation_input_tokens"\s*:\s*(\d+)', 1)[-1] AS BIGINT)
        AS cache_creation_input_tokens,
    try_cast(regexp_extract_all(response, '"cache_read_input_tokens"\s*:\s*(\d+)', 1)[-1] AS BIGINT)
        AS cache_read_input_tokens,
    try_cast(regexp_extract_all(response, '"thinking_tokens"\s*:\s*(\d+)', 1)[-1] AS BIGINT) AS thinking_tokens,
    coalesce(NOT truncated AND regexp_matches(response, '(^|\n)event: message_stop(\r?\n|$)'), false) AS usage_complete
FROM sides
