-- uses: audit_rows
SELECT * FROM audit_rows
WHERE record_family = 'audit'
QUALIFY recency = max(recency) OVER (PARTITION BY document_id)
