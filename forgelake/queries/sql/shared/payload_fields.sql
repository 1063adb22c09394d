-- Every valid webhook or usage payload, as maps from a dotted path to its value in each type.
WITH payloads AS (
    SELECT raw_payload FROM webhook_deliveries UNION SELECT raw_payload FROM usage_envelopes
), valid AS MATERIALIZED (
    SELECT sha256(raw_payload) AS payload_sha256, raw_payload FROM payloads WHERE json_valid(raw_payload)
), nodes AS (
    SELECT payload_sha256, substr(node.fullkey, 3) AS place, node.type, node.value,
        nullif(trim(node.value ->> '$', ' '), '') AS content,
        CASE WHEN regexp_full_match(content, '[-+0-9.eE]+') THEN try_cast(content AS DECIMAL(38, 12)) END AS number
    FROM valid, json_tree(raw_payload) AS node
    WHERE node.type <> 'NULL'
)
SELECT payload_sha256,
    map(list(place), list(content)) AS text_at,
    map(list(place), list(try_cast(trunc(number) AS BIGINT))) AS int_at,
    map(list(place), list(number)) AS decimal_at,
    map(list(place), list(try_cast(content AS DOUBLE))) AS double_at,
    map(list(place), list(CASE lower(content) WHEN 'true' THEN true WHEN 'false' THEN false END)) AS flag_at,
    map(list(place), list(CASE
        WHEN abs(number) < 1e11 THEN make_timestamp(trunc(number * 1000000)::BIGINT)
        WHEN abs(number) < 253402300800000 THEN make_timestamp(trunc(number * 1000)::BIGINT)
        WHEN regexp_matches(content, '^\d{4}-.*:.*[-+]') THEN timezone('UTC', try_cast(content AS TIMESTAMPTZ))
        WHEN regexp_matches(content, '^\d{4}-') THEN try_cast(content AS TIMESTAMP)
    END)) AS time_at,
    map(list(place), list(value::VARCHAR)) AS json_at,
    map(list(place), list(CASE type WHEN 'ARRAY' THEN value ->> '$[*]' END)) AS list_at
FROM nodes
GROUP BY payload_sha256
