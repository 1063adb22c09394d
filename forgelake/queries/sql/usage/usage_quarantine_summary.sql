-- uses: envelopes
SELECT report_day, source, report_type, fault AS reason, count(DISTINCT object_path) AS files,
    count(DISTINCT (object_path, position)) AS records
FROM envelopes
WHERE fault IS NOT NULL
GROUP BY ALL
