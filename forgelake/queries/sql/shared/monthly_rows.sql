-- uses: delivery_rows
-- What a run per month of arrival makes of each row. The first payload stored for an id stays.
WITH within_run AS (
    SELECT *, date_trunc('month', arrival_day) AS run,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT payload_sha256) OVER copies > 1 THEN 'conflicting_payload_hash'
            WHEN row_number() OVER (copies ORDER BY received_at DESC, bronze_object_path DESC, row_index DESC) > 1
                THEN 'duplicate'
        END AS refusal
    FROM delivery_rows
    WINDOW copies AS (PARTITION BY date_trunc('month', arrival_day), delivery_id, fault)
)
SELECT *,
    CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN payload_sha256 = first(payload_sha256) OVER (PARTITION BY delivery_id, refusal ORDER BY run NULLS FIRST)
            THEN 'stored'
        ELSE 'conflicting_canonical_payload'
    END AS outcome
FROM within_run
