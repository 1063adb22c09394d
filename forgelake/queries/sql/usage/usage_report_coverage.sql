WITH dated AS (
    SELECT * REPLACE (try_cast(report_day AS DATE) AS report_day, try_cast(collection_date AS DATE) AS collection_date)
    FROM usage_envelopes
    WHERE report_type IN ('enterprise', 'users', 'repositories', 'user_teams')
), latest AS (
    SELECT *, count(DISTINCT collection_date) OVER report AS collections
    FROM dated
    WHERE report_day IS NOT NULL
    WINDOW report AS (PARTITION BY enterprise_slug, report_day, report_type)
    QUALIFY collection_date = max(collection_date) OVER report
)
SELECT enterprise_slug, report_day, report_type, collection_date, collections, count(*) AS source_rows,
    count(DISTINCT user_id) AS users, count(DISTINCT repository_id) AS repositories, count(DISTINCT team_id) AS teams
FROM latest
GROUP BY ALL
