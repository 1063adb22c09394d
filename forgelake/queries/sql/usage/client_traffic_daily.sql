-- uses: client_entries
SELECT *, (sum(prompt_tokens) OVER (PARTITION BY report_day))::BIGINT AS day_prompt_tokens,
    (sum(output_tokens) OVER (PARTITION BY report_day))::BIGINT AS day_output_tokens
FROM (
    SELECT report_day, client,
        sum(int_at[element || 'request_count'])::BIGINT AS request_count,
        sum(int_at[element || 'session_count'])::BIGINT AS session_count,
        sum(int_at[element || 'token_usage.prompt_tokens_sum'])::BIGINT AS prompt_tokens,
        sum(int_at[element || 'token_usage.output_tokens_sum'])::BIGINT AS output_tokens
    FROM client_entries
    WHERE report_type = 'enterprise'
    GROUP BY ALL
)
