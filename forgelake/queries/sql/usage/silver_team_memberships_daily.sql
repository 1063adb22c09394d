-- uses: current_records
SELECT record_key AS user_team_membership_key, report_day, enterprise_slug, enterprise_id,
    text_at['organization_id'] AS organization_id, user_id, user_login, team_id, team_slug,
    collection_date, collected_at, raw_payload, bronze_object_path
FROM current_records
WHERE report_type = 'user_teams'
