-- uses: audit_rows
-- The latest copy of each document among those with an action.
SELECT *, count(*) OVER document AS copies, count(DISTINCT payload_sha256) OVER document = 1 AS sound
FROM audit_rows
WHERE record_family = 'audit' AND action <> ''
WINDOW document AS (PARTITION BY document_id)
QUALIFY recency = max(recency) OVER document
