-- uses: current_records
SELECT record_key AS user_usage_key, report_day, enterprise_slug, enterprise_id, user_id, user_login,
    decimal_at['ai_credits_used'] AS ai_credits_used,
    flag_at['client_telemetry_present'] AS client_telemetry_present,
    json_at['usage_metrics_requirements'] AS usage_metrics_requirements_json,
    int_at['distinct_skill_use_count'] AS distinct_skill_use_count,
    int_at['distinct_custom_agent_use_count'] AS distinct_custom_agent_use_count,
    int_at['distinct_mcp_use_count'] AS distinct_mcp_use_count,
    int_at['distinct_slash_cmd_use_count'] AS distinct_slash_cmd_use_count,
    int_at['distinct_plugin_use_count'] AS distinct_plugin_use_count,
    int_at['user_initiated_interaction_count'] AS user_initiated_interaction_count,
    int_at['code_generation_activity_count'] AS code_generation_activity_count,
    int_at['code_acceptance_activity_count'] AS code_acceptance_activity_count,
    int_at['loc_suggested_to_add_sum'] AS loc_suggested_to_add_sum,
    int_at['loc_suggested_to_delete_sum'] AS loc_suggested_to_delete_sum,
    int_at['loc_added_sum'] AS loc_added_sum,
    int_at['loc_deleted_sum'] AS loc_deleted_sum,
    flag_at['used_agent'] AS used_agent,
    flag_at['used_chat'] AS used_chat,
    flag_at['used_cli'] AS used_cli,
    flag_at['used_vscode_agent'] AS used_vscode_agent,
    flag_at['used_assistant_app'] AS used_assistant_app,
    flag_at['used_assistant_cloud_agent'] AS used_assistant_cloud_agent,
    flag_at['used_assistant_coding_agent'] AS used_assistant_coding_agent,
    flag_at['used_assistant_code_review_active'] AS used_assistant_code_review_active,
    flag_at['used_assistant_code_review_passive'] AS used_assistant_code_review_passive,
    try_cast(int_at['ai_adoption_phase.phase_number'] AS INT) AS ai_adoption_phase_number,
    text_at['ai_adoption_phase.phase'] AS ai_adoption_phase,
    text_at['ai_adoption_phase.version'] AS ai_adoption_phase_version,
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
    text_at['totals_by_cli.last_known_cli_version.cli_version'] AS last_known_cli_version,
    time_at['totals_by_cli.last_known_cli_version.sampled_at'] AS last_known_cli_version_sampled_at,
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
    collection_date, collected_at, raw_payload, bronze_object_path
FROM current_records
WHERE report_type = 'users'
