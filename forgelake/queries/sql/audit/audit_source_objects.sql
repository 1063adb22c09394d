-- uses: audit_rows
SELECT source_object_key, source_object_version, count(*) AS normalized_record_count,
    min(source_record_index) AS first_record_index, max(source_record_index) AS last_record_index,
    count(DISTINCT source_record_index) AS distinct_records,
    last_record_index - distinct_records + 1 AS missing_records,
    min(normalized_at) AS first_normalized_at, count(DISTINCT normalized_at) AS passes
FROM audit_rows
GROUP BY source_object_key, source_object_version
