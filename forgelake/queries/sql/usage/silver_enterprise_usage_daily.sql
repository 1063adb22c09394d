-- uses: current_records
SELECT record_key AS enterprise_usage_key, report_day, enterprise_slug, enterprise_id,
    int_at['missing_client_telemetry_user_count'] AS missing_client_telemetry_user_count,
    int_at['below_usage_metrics_minimum_user_count'] AS below_usage_metrics_minimum_user_count,
    int_at['daily_active_users'] AS daily_active_users,
    int_at['weekly_active_users'] AS weekly_active_users,
    int_at['monthly_active_users'] AS monthly_active_users,
    int_at['daily_active_assistant_cloud_agent_users'] AS daily_active_assistant_cloud_agent_users,
    int_at['weekly_active_assistant_cloud_agent_users'] AS weekly_active_assistant_cloud_agent_users,
    int_at['monthly_active_assistant_cloud_agent_users'] AS monthly_active_assistant_cloud_agent_users,
    int_at['daily_active_assistant_code_review_users'] AS daily_active_assistant_code_review_users,
    int_at['weekly_active_assistant_code_review_users'] AS weekly_active_assistant_code_review_users,
    int_at['monthly_active_assistant_code_review_users'] AS monthly_active_assistant_code_review_users,
    int_at['daily_passive_assistant_code_review_users'] AS daily_passive_assistant_code_review_users,
    int_at['weekly_passive_assistant_code_review_users'] AS weekly_passive_assistant_code_review_users,
    int_at['monthly_passive_assistant_code_review_users'] AS monthly_passive_assistant_code_review_users,
    int_at['daily_active_cli_users'] AS daily_active_cli_users,
    int_at['weekly_active_cli_users'] AS weekly_active_cli_users,
    int_at['monthly_active_cli_users'] AS monthly_active_cli_users,
    int_at['daily_active_assistant_app_users'] AS daily_active_assistant_app_users,
    int_at['weekly_active_assistant_app_users'] AS weekly_active_assistant_app_users,
    int_at['monthly_active_assistant_app_users'] AS monthly_active_assistant_app_users,
    int_at['daily_active_vscode_agent_users'] AS daily_active_vscode_agent_users,
    int_at['weekly_active_vscode_agent_users'] AS weekly_active_vscode_agent_users,
    int_at['monthly_active_vscode_agent_users'] AS monthly_active_vscode_agent_users,
    int_at['monthly_active_chat_users'] AS monthly_active_chat_users,
    int_at['monthly_active_agent_users'] AS monthly_active_agent_users,
    int_at['user_initiated_interaction_count'] AS user_initiated_interaction_count,
    int_at['code_generation_activity_count'] AS code_generation_activity_count,
    int_at['code_acceptance_activity_count'] AS code_acceptance_activity_count,
    int_at['loc_suggested_to_add_sum'] AS loc_suggested_to_add_sum,
    int_at['loc_suggested_to_delete_sum'] AS loc_suggested_to_delete_sum,
    int_at['loc_added_sum'] AS loc_added_sum,
    int_at['loc_deleted_sum'] AS loc_deleted_sum,
    int_at['totals_by_cli.session_count'] AS cli_session_count,
    int_at['totals_by_cli.request_count'] AS cli_request_count,
    int_at['totals_by_cli.prompt_count'] AS cli_prompt_count,
    int_at['totals_by_cli.token_usage.output_tokens_sum'] AS cli_output_tokens_sum,
    int_at['totals_by_cli.token_usage.prompt_tokens_sum'] AS cli_prompt_tokens_sum,
    double_at['totals_by_cli.token_usage.avg_tokens_per_request'] AS cli_avg_tokens_per_request,
    int_at['totals_by_assistant_app.session_count'] AS assistant_app_session_count,
    int_at['totals_by_assistant_app.request_count'] AS assistant_app_request_count,
    int_at['totals_by_assistant_app.prompt_count'] AS assistant_app_prompt_count,
    int_at['totals_by_assistant_app.token_usage.output_tokens_sum'] AS assistant_app_output_tokens_sum,
    int_at['totals_by_assistant_app.token_usage.prompt_tokens_sum'] AS assistant_app_prompt_tokens_sum,
    double_at['totals_by_assistant_app.token_usage.avg_tokens_per_request'] AS assistant_app_avg_tokens_per_request,
    int_at['totals_by_vscode_agent.session_count'] AS vscode_agent_session_count,
    int_at['totals_by_vscode_agent.total_user_messages'] AS vscode_agent_total_user_messages,
    int_at['pull_requests.total_created'] AS pull_requests_created,
    int_at['pull_requests.total_reviewed'] AS pull_requests_reviewed,
    int_at['pull_requests.total_merged'] AS pull_requests_merged,
    double_at['pull_requests.median_minutes_to_merge'] AS median_minutes_to_merge,
    int_at['pull_requests.total_suggestions'] AS pull_request_suggestions,
    int_at['pull_requests.total_applied_suggestions'] AS pull_request_applied_suggestions,
    int_at['pull_requests.total_created_by_assistant'] AS pull_requests_created_by_assistant,
    int_at['pull_requests.total_reviewed_by_assistant'] AS pull_requests_reviewed_by_assistant,
    int_at['pull_requests.total_merged_created_by_assistant'] AS pull_requests_merged_created_by_assistant,
    int_at['pull_requests.total_merged_reviewed_by_assistant'] AS pull_requests_merged_reviewed_by_assistant,
    double_at['pull_requests.median_minutes_to_merge_assistant_authored'] AS median_minutes_to_merge_assistant_authored,
    double_at['pull_requests.median_minutes_to_merge_assistant_reviewed'] AS median_minutes_to_merge_assistant_reviewed,
    int_at['pull_requests.total_assistant_suggestions'] AS assistant_suggestions,
    int_at['pull_requests.total_assistant_applied_suggestions'] AS assistant_applied_suggestions,
    json_at['pull_requests.assistant_suggestions_by_comment_type'] AS assistant_suggestions_by_comment_type_json,
    json_at['totals_by_client'] AS totals_by_client_json,
    json_at['totals_by_skill'] AS totals_by_skill_json,
    json_at['totals_by_custom_agent'] AS totals_by_custom_agent_json,
    json_at['totals_by_mcp'] AS totals_by_mcp_json,
    json_at['totals_by_slash_cmd'] AS totals_by_slash_cmd_json,
    json_at['totals_by_plugin'] AS totals_by_plugin_json,
    json_at['totals_by_feature'] AS totals_by_feature_json,
    json_at['totals_by_ide'] AS totals_by_ide_json,
    json_at['totals_by_language_feature'] AS totals_by_language_feature_json,
    json_at['totals_by_language_model'] AS totals_by_language_model_json,
    json_at['totals_by_model_feature'] AS totals_by_model_feature_json,
    json_at['totals_by_3rd_party_agent'] AS totals_by_third_party_agent_json,
    json_at['totals_by_ai_adoption_phase'] AS totals_by_ai_adoption_phase_json,
    collection_date, collected_at, raw_payload, bronze_object_path
FROM current_records
WHERE report_type = 'enterprise'
