-- uses: deliveries
SELECT delivery.*,
    CASE
        WHEN event_type IN ('member', 'membership', 'organization_block') THEN 'user'
        WHEN event_type IN ('team', 'team_add') THEN 'team'
        WHEN event_type IN ('repository', 'repository_import') THEN 'repository'
        ELSE 'organization'
    END AS subject_type,
    coalesce(int_at['member.id'], int_at['membership.user.id'], int_at['blocked_user.id'], int_at['team.id'],
        repository_id, organization_id) AS subject_id,
    coalesce(text_at['member.login'], text_at['membership.user.login'], text_at['blocked_user.login'],
        organization_login) AS subject_login,
    coalesce(text_at['team.name'], repository_full_name, organization_login) AS subject_name,
    text_at['membership.role'] AS membership_role,
    text_at['team.privacy'] AS team_privacy,
    repository_visibility AS subject_visibility,
    json_at['changes'] AS changes_json
FROM deliveries
WHERE event_family = 'organization_activity'
