WITH reports(source, report_type, nearest, farthest) AS (
    VALUES ('billing', 'ai_credit', 1, 7), ('billing', 'premium_request', 1, 7), ('usage', 'enterprise', 4, 10),
        ('usage', 'users', 4, 10), ('usage', 'repositories', 4, 10), ('usage', 'user_teams', 4, 10)
), offsets AS (
    SELECT source, report_type, unnest(generate_series(nearest, farthest))::INT AS days_back FROM reports
), planned AS (
    SELECT *, unnest((SELECT list(offsets) FROM offsets), recursive := true)
    FROM (SELECT DISTINCT enterprise_slug, collection_date FROM report_downloads)
)
SELECT enterprise_slug, collection_date, source, report_type, report_day,
    CASE
        WHEN count(http_status) = 0 THEN 'missing'
        WHEN NOT bool_and(http_status = 200 OR (http_status = 204 AND source = 'usage')) THEN 'failed'
        WHEN count(content) = 0 THEN 'no_data'
        ELSE 'landed'
    END AS status,
    count(content) AS files
FROM (SELECT *, collection_date - days_back AS report_day FROM planned)
LEFT JOIN report_downloads USING (enterprise_slug, collection_date, source, report_type, report_day)
GROUP BY ALL
