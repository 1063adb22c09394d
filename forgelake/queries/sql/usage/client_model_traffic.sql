-- uses: client_entries
WITH models AS (
    SELECT *, generate_subscripts(list_at[element || 'totals_by_model'], 1)::INT AS model_position
    FROM client_entries
    WHERE report_type = 'enterprise'
), placed AS (
    SELECT *, format('{}totals_by_model[{}].', element, model_position - 1) AS entry FROM models
)
SELECT enterprise_id, report_day, client_position, model_position, client,
    text_at[entry || 'model'] AS model,
    text_at[entry || 'model_selection_mode'] AS model_selection_mode,
    int_at[entry || 'request_count'] AS request_count,
    int_at[entry || 'token_usage.prompt_tokens_sum'] AS prompt_tokens,
    int_at[entry || 'token_usage.output_tokens_sum'] AS output_tokens,
    double_at[entry || 'token_usage.avg_tokens_per_request'] AS avg_tokens_per_request
FROM placed
