-- uses: push_deliveries
SELECT received_at::DATE AS received_day, count(*) AS push_deliveries, count(*) FILTER (forced) AS force_pushes
FROM push_deliveries
GROUP BY ALL
