-- uses: deliveries
SELECT outcome AS reason, count(DISTINCT [delivery_id, payload_sha256, bronze_object_path]) AS quarantined_rows,
    (SELECT count(*) FROM deliveries) AS canonical_rows
FROM judged_rows
WHERE outcome NOT IN ('canonical', 'duplicate')
GROUP BY outcome
