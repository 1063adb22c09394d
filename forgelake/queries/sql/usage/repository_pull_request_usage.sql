-- uses: current_records
SELECT record_key AS repository_usage_key, report_day, repository_full_name,
    int_at['pull_requests.total_created'] AS pull_requests_created,
    int_at['pull_requests.total_created_by_assistant'] AS pull_requests_created_by_assistant,
    int_at['pull_requests.total_reviewed'] AS pull_requests_reviewed,
    int_at['pull_requests.total_reviewed_by_assistant'] AS pull_requests_reviewed_by_assistant,
    int_at['pull_requests.total_merged'] AS pull_requests_merged,
    double_at['pull_requests.median_minutes_to_merge'] AS median_minutes_to_merge
FROM current_records
WHERE report_type = 'repositories'
