-- uses: assistant_rows
SELECT document_id, event_id, platform_request_id, event_timestamp, assistant_record_type, user_id, enterprise_id,
    endpoint, truncated, model, requested_max_tokens, request_message_count, request_tool_count, input_tokens,
    output_tokens, cache_creation_input_tokens, cache_read_input_tokens, thinking_tokens, usage_complete
FROM assistant_rows
