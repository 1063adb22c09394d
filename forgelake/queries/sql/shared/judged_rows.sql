-- uses: delivery_rows
-- What one run over all of bronze makes of each row.
SELECT *,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN count(DISTINCT payload_sha256) OVER copies > 1 THEN 'conflicting_payload_hash'
        WHEN row_number() OVER (copies ORDER BY received_at DESC, bronze_object_path DESC, row_index DESC) = 1
            THEN 'canonical'
        ELSE 'duplicate'
    END AS outcome
FROM delivery_rows
WINDOW copies AS (PARTITION BY delivery_id, fault)
