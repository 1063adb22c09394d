-- uses: published_pages
SELECT enterprise_slug, snapshot_date,
    last(try_cast(body ->> '$.total_seats_purchased' AS INT) ORDER BY page_number)
        FILTER (json_exists(body, '$.total_seats_purchased')) AS total_seats_purchased,
    last(try_cast(body ->> '$.total_seats_consumed' AS INT) ORDER BY page_number)
        FILTER (json_exists(body, '$.total_seats_consumed')) AS total_seats_consumed,
    total_seats_purchased - total_seats_consumed AS seats_available,
    sum(len(users))::INT AS user_count, count(*)::INT AS page_count
FROM published_pages
GROUP BY enterprise_slug, snapshot_date
