-- uses: current_records
SELECT table_name, record_key, report_day, collection_date, collected_at, raw_payload, bronze_object_path
FROM current_records
