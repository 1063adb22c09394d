-- uses: latest_audit_copies
WITH labelled AS (
    SELECT normalized_at::DATE AS ingest_day, coalesce(action_category, 'Uncategorized') AS category
    FROM latest_audit_copies
)
SELECT ingest_day, category, count(*) AS events
FROM labelled
WHERE category IN (SELECT category FROM labelled GROUP BY category ORDER BY count(*) DESC, category LIMIT 10)
GROUP BY ALL
