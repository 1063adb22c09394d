-- uses: current_records
SELECT record_key AS repository_usage_key, report_day, enterprise_slug, enterprise_id,
    text_at['organization_id'] AS organization_id,
    repository_id,
    text_at['repo_owner_name'] AS repository_owner,
    text_at['repo_name'] AS repository_name,
    repository_full_name,
    lower(text_at['repo_visibility']) AS repository_visibility,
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
    json_at['pull_request_review_times'] AS pull_request_review_times_json,
    json_at['assistant_code_review'] AS assistant_code_review_json,
    int_at['assistant_code_review.total_comments_evaluated'] AS assistant_review_comments_evaluated,
    int_at['assistant_code_review.total_comments_addressed'] AS assistant_review_comments_addressed,
    int_at['assistant_code_review.total_merged_no_human_change_request_after_review']
        AS assistant_review_merged_no_human_change_request,
    collection_date, collected_at, raw_payload, bronze_object_path
FROM current_records
WHERE report_type = 'repositories'
