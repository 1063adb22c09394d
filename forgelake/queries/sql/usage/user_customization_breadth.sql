-- uses: current_records
SELECT record_key AS user_usage_key, report_day, user_id, user_login,
    int_at['distinct_skill_use_count'] AS distinct_skill_use_count,
    int_at['distinct_custom_agent_use_count'] AS distinct_custom_agent_use_count,
    int_at['distinct_mcp_use_count'] AS distinct_mcp_use_count,
    int_at['distinct_slash_cmd_use_count'] AS distinct_slash_cmd_use_count,
    int_at['distinct_plugin_use_count'] AS distinct_plugin_use_count
FROM current_records
WHERE report_type = 'users'
