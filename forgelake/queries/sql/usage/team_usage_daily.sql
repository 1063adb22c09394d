-- uses: current_records
SELECT report_day, membership.text_at['organization_id'] AS organization_id, membership.team_slug,
    count(DISTINCT user_id) AS active_users,
    sum(person.decimal_at['ai_credits_used']) AS ai_credits_used,
    sum(person.int_at['user_initiated_interaction_count'])::BIGINT AS interactions,
    sum(person.int_at['code_acceptance_activity_count'])::BIGINT AS acceptances
FROM current_records AS membership JOIN current_records AS person USING (report_day, enterprise_id, user_id)
WHERE membership.report_type = 'user_teams' AND person.report_type = 'users'
GROUP BY ALL
