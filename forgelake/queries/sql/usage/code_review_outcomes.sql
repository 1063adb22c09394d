-- uses: current_records
SELECT repository_full_name,
    sum(int_at['assistant_code_review.total_comments_evaluated'])::BIGINT AS evaluated_comments,
    sum(int_at['assistant_code_review.total_comments_addressed'])::BIGINT AS addressed_comments,
    100 * addressed_comments / nullif(evaluated_comments, 0) AS addressed_percent,
    100 * sum(sufficed) / nullif(sum(reviewed) FILTER (sufficed IS NOT NULL), 0)
        AS no_later_human_change_request_percent
FROM (
    SELECT *, int_at['assistant_code_review.total_merged_no_human_change_request_after_review'] AS sufficed,
        int_at['pull_requests.total_merged_reviewed_by_assistant'] AS reviewed
    FROM current_records
    WHERE report_type = 'repositories'
)
GROUP BY repository_full_name
