-- uses: push_deliveries
SELECT event_at::DATE AS event_day, organization_login, repository_full_name, ref, count(*) AS push_deliveries,
    sum(commit_count)::BIGINT AS commits, sum(distinct_commit_count)::BIGINT AS distinct_commits,
    count(*) FILTER (forced) AS force_pushes
FROM push_deliveries
GROUP BY ALL
