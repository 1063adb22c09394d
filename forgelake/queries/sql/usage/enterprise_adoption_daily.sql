-- uses: current_records
SELECT report_day,
    sum(int_at['daily_active_users'])::BIGINT AS daily_active_users,
    sum(int_at['weekly_active_users'])::BIGINT AS weekly_active_users,
    sum(int_at['monthly_active_users'])::BIGINT AS monthly_active_users,
    sum(int_at['user_initiated_interaction_count'])::BIGINT AS user_initiated_interaction_count,
    sum(int_at['code_generation_activity_count'])::BIGINT AS code_generation_activity_count,
    sum(int_at['code_acceptance_activity_count'])::BIGINT AS code_acceptance_activity_count,
    sum(int_at['loc_added_sum'])::BIGINT AS loc_added_sum,
    sum(int_at['loc_deleted_sum'])::BIGINT AS loc_deleted_sum,
    sum(int_at['daily_active_cli_users'])::BIGINT AS daily_active_cli_users,
    sum(int_at['daily_active_assistant_app_users'])::BIGINT AS daily_active_assistant_app_users,
    sum(int_at['daily_active_assistant_cloud_agent_users'])::BIGINT AS daily_active_assistant_cloud_agent_users,
    sum(int_at['daily_active_assistant_code_review_users'])::BIGINT AS daily_active_assistant_code_review_users,
    sum(int_at['daily_active_vscode_agent_users'])::BIGINT AS daily_active_vscode_agent_users,
    sum(int_at['missing_client_telemetry_user_count'])::BIGINT AS missing_client_telemetry_user_count,
    sum(int_at['below_usage_metrics_minimum_user_count'])::BIGINT AS below_usage_metrics_minimum_user_count,
    sum(int_at['pull_requests.total_created'])::BIGINT AS pull_requests_created,
    sum(int_at['pull_requests.total_created_by_assistant'])::BIGINT AS pull_requests_created_by_assistant,
    sum(int_at['pull_requests.total_reviewed'])::BIGINT AS pull_requests_reviewed,
    sum(int_at['pull_requests.total_reviewed_by_assistant'])::BIGINT AS pull_requests_reviewed_by_assistant,
    100 * code_acceptance_activity_count / nullif(code_generation_activity_count, 0) AS acceptance_percent,
    user_initiated_interaction_count / nullif(daily_active_users, 0) AS interactions_per_active_user
FROM current_records
WHERE report_type = 'enterprise'
GROUP BY report_day
