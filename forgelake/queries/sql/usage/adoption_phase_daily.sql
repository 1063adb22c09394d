-- uses: current_records
SELECT report_day, try_cast(int_at['ai_adoption_phase.phase_number'] AS INT) AS ai_adoption_phase_number,
    text_at['ai_adoption_phase.phase'] AS ai_adoption_phase, count(*) AS users,
    sum(decimal_at['ai_credits_used']) AS ai_credits_used,
    sum(int_at['user_initiated_interaction_count'])::BIGINT AS interactions,
    sum(int_at['code_acceptance_activity_count'])::BIGINT AS acceptances
FROM current_records
WHERE report_type = 'users'
GROUP BY ALL
