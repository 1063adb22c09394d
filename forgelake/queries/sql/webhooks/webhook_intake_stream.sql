WITH decoded AS (
    SELECT *,
        CASE lower(trim(split_part(content_type, ';', 1), ' '))
            WHEN 'application/json' THEN body
            WHEN 'application/x-www-form-urlencoded' THEN CASE
                WHEN NOT contains(regexp_replace(body[9:], '%[0-9A-Fa-f]{2}', '', 'g'), '%')
                    THEN try(url_decode(replace(body[9:], '+', ' ')))
            END
        END AS raw_payload,
        CASE WHEN json_valid(raw_payload) THEN raw_payload END AS payload,
        epoch_ms(request_time_epoch_ms) AS received_at
    FROM webhook_requests
)
SELECT coalesce(delivery_header, '') AS id, request_id, request_time_epoch_ms AS received_at_epoch_ms,
    coalesce(event_header, '') AS event_type, coalesce(payload ->> '$.action', '') AS action,
    try_cast(split_part(payload ->> '$.repository.id', '.', 1) AS BIGINT) AS repository_id,
    payload ->> '$.repository.full_name' AS repository_full_name,
    try_cast(split_part(payload ->> '$.sender.id', '.', 1) AS BIGINT) AS sender_id,
    payload ->> '$.sender.login' AS sender_login,
    raw_payload,
    strftime(received_at, '%Y') AS year, strftime(received_at, '%m') AS month, strftime(received_at, '%d') AS day
FROM decoded
WHERE json_type(payload) = 'OBJECT'
