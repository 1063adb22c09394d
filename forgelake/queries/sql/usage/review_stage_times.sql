-- uses: current_records
WITH elements AS (
    SELECT *, generate_subscripts(list_at['pull_request_review_times'], 1)::INT AS place
    FROM current_records
    WHERE report_type = 'repositories'
), placed AS (
    SELECT *, format('pull_request_review_times[{}].', place - 1) AS element FROM elements
)
SELECT record_key AS repository_usage_key, place AS position, report_day, repository_full_name,
    text_at[element || 'authored_by'] AS authored_by,
    text_at[element || 'reviewed_by'] AS reviewed_by,
    int_at[element || 'total_merged'] AS qualifying_merges,
    double_at[element || 'median_minutes_ready_to_first_review'] AS median_minutes_to_first_review,
    double_at[element || 'p90_minutes_ready_to_first_review'] AS p90_minutes_to_first_review,
    double_at[element || 'median_minutes_first_to_final_review'] AS median_minutes_in_review,
    double_at[element || 'median_minutes_final_review_to_merge'] AS median_minutes_waiting_to_merge
FROM placed
