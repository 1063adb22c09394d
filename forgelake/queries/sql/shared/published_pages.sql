-- The pages of the licence snapshots that are complete.
WITH parsed AS (
    SELECT *, CASE WHEN try(json_type(body, '$.users')) = 'ARRAY' THEN json_extract(body, '$.users[*]') END AS users
    FROM license_pages
    WHERE page_number >= 1
), own AS (
    SELECT *, min(page_number) FILTER (len(users) < 100) OVER (PARTITION BY enterprise_slug, snapshot_date) AS last_page
    FROM parsed
    QUALIFY page_number <= last_page
)
SELECT * FROM own
WHERE http_status = 200 AND users IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY enterprise_slug, snapshot_date) = last_page
