-- uses: audit_rows
WITH sides AS (
    SELECT * FROM audit_rows
    WHERE record_family = 'assistant_usage' AND platform_request_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY platform_request_id, assistant_record_type ORDER BY event_timestamp, event_id, payload_sha256
    ) = 1
)
SELECT platform_request_id,
    CASE
        WHEN response.recency IS NULL THEN 'request_only'
        WHEN request.recency IS NULL THEN 'response_only'
        ELSE 'paired'
    END AS status,
    request.event_id AS request_event_id, request.event_timestamp AS requested_at,
    response.event_id AS response_event_id, response.event_timestamp AS responded_at,
    if(status = 'response_only', response.user_id, request.user_id) AS user_id,
    if(status = 'response_only', response.endpoint, request.endpoint) AS endpoint,
    date_sub('millisecond', requested_at, responded_at) AS latency_ms
FROM (FROM sides WHERE assistant_record_type = 'request') AS request
FULL JOIN (FROM sides WHERE assistant_record_type = 'response') AS response USING (platform_request_id)
