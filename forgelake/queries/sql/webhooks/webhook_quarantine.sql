-- uses: judged_rows
SELECT sha256(concat(delivery_id, '|', payload_sha256, '|', bronze_object_path, '|', outcome)) AS quarantine_id,
    delivery_id, event_type, outcome AS reason, payload_sha256, bronze_object_path, received_at
FROM judged_rows
WHERE outcome NOT IN ('canonical', 'duplicate')
QUALIFY row_number() OVER (PARTITION BY quarantine_id ORDER BY row_index DESC) = 1
