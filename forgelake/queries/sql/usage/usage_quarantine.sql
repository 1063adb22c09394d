-- uses: envelopes
SELECT sha256(concat(source, '|', report_type, '|', report_day, '|', object_path, '|', fault)) AS quarantine_id,
    source, report_type, report_day, first(collection_date ORDER BY position) AS collection_date, fault AS reason,
    first(raw_payload ORDER BY position) AS raw_payload, bronze_object_path, count(DISTINCT position) AS records
FROM envelopes
WHERE fault IS NOT NULL
GROUP BY ALL
