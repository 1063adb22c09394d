WITH pages AS (
    SELECT *, CASE WHEN try(json_type(body, '$.users')) = 'ARRAY' THEN json_array_length(body, '$.users') END AS listed
    FROM license_pages
    WHERE page_number >= 1
    QUALIFY count(*) FILTER (listed < 100) OVER (
        PARTITION BY enterprise_slug, snapshot_date ORDER BY page_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
)
SELECT enterprise_slug, snapshot_date,
    CASE
        WHEN bool_or(http_status <> 200) THEN 'failed_page'
        WHEN bool_or(listed IS NULL) THEN 'malformed_page'
        WHEN min(listed) >= 100 OR count(*) < max(page_number) THEN 'missing_page'
        ELSE 'published'
    END AS status
FROM pages
GROUP BY ALL
