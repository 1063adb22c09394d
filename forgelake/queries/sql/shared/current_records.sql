-- uses: envelopes
SELECT * FROM envelopes
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, record_key
    ORDER BY collection_date DESC, collected_at DESC, object_path DESC, position DESC
) = 1
