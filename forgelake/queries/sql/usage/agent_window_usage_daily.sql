-- uses: current_records
SELECT report_day,
    sum(int_at['daily_active_vscode_agent_users'])::BIGINT AS daily_active_vscode_agent_users,
    sum(int_at['weekly_active_vscode_agent_users'])::BIGINT AS weekly_active_vscode_agent_users,
    sum(int_at['monthly_active_vscode_agent_users'])::BIGINT AS monthly_active_vscode_agent_users,
    sum(int_at['totals_by_vscode_agent.session_count'])::BIGINT AS vscode_agent_session_count,
    sum(int_at['totals_by_vscode_agent.total_user_messages'])::BIGINT AS vscode_agent_total_user_messages
FROM current_records
WHERE report_type = 'enterprise'
GROUP BY ALL
