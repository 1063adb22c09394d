-- uses: judged_rows
SELECT DISTINCT arrival_day, outcome,
    count(*) OVER (PARTITION BY arrival_day, outcome) AS row_count,
    count(*) OVER (PARTITION BY arrival_day) AS day_source_rows,
    count(*) FILTER (outcome = 'canonical') OVER (PARTITION BY arrival_day) AS day_canonical_rows
FROM judged_rows
