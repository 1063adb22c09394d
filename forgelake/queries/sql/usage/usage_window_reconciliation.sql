-- uses: current_records
WITH reported AS (
    SELECT DISTINCT enterprise_id, report_start_day, report_end_day, user_id, retrieved_at,
        user_initiated_interaction_count AS window_interactions,
        code_generation_activity_count AS window_generations,
        code_acceptance_activity_count AS window_acceptances
    FROM usage_windows
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY enterprise_id, report_start_day, report_end_day)
), daily AS (
    SELECT enterprise_id, report_start_day, report_end_day, user_id, count(*) AS records,
        sum(int_at['user_initiated_interaction_count'])::BIGINT AS daily_interactions,
        sum(int_at['code_generation_activity_count'])::BIGINT AS daily_generations,
        sum(int_at['code_acceptance_activity_count'])::BIGINT AS daily_acceptances
    FROM (SELECT DISTINCT enterprise_id, report_start_day, report_end_day FROM usage_windows)
    JOIN current_records USING (enterprise_id)
    WHERE report_type = 'users' AND report_day BETWEEN report_start_day AND report_end_day
    GROUP BY ALL
)
SELECT enterprise_id, report_start_day, report_end_day, user_id,
    window_interactions, window_generations, window_acceptances,
    daily_interactions, daily_generations, daily_acceptances, coalesce(records, 0) AS days,
    CASE
        WHEN records IS NULL THEN 'only_window'
        WHEN retrieved_at IS NULL THEN 'only_daily'
        WHEN [window_interactions, window_generations, window_acceptances]
            IS NOT DISTINCT FROM [daily_interactions, daily_generations, daily_acceptances] THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM reported FULL JOIN daily USING (enterprise_id, report_start_day, report_end_day, user_id)
