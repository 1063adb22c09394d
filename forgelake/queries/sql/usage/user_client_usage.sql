-- uses: client_entries
SELECT record_key AS user_usage_key, report_day, user_id, user_login,
    sum(int_at[element || 'request_count'])::BIGINT AS request_count,
    sum(int_at[element || 'session_count'])::BIGINT AS session_count
FROM client_entries
WHERE report_type = 'users' AND client = 'termpal'
GROUP BY ALL
