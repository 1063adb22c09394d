-- uses: published_pages
SELECT enterprise_slug, snapshot_date, page_number, position, timezone('UTC', collected_at) AS collected_at,
    person ->> '$.cloud_login' AS login,
    person ->> '$.cloud_name' AS name,
    person ->> '$.cloud_profile' AS profile,
    MAP {'true': true, 'false': false}[lower(trim(person ->> '$.cloud_user'))] AS has_cloud_user,
    MAP {'true': true, 'false': false}[lower(trim(person ->> '$.server_user'))] AS has_server_user,
    coalesce(person ->> '$.server_user_ids[*]', []) AS server_user_ids,
    coalesce(person ->> '$.cloud_member_roles[*]', []) AS member_roles,
    coalesce(person ->> '$.cloud_enterprise_roles[*]', []) AS enterprise_roles,
    coalesce(person ->> '$.cloud_orgs_with_pending_invites[*]', []) AS organizations_with_pending_invites,
    MAP {'true': true, 'false': false}[lower(trim(person ->> '$.cloud_two_factor_auth'))] AS two_factor_enabled,
    person ->> '$.license_type' AS license_type,
    try_cast(trunc(try_cast(person ->> '$.total_user_accounts' AS DOUBLE)) AS INT) AS total_user_accounts,
    MAP {'true': true, 'false': false}[lower(trim(person ->> '$.studio_subscription_user'))] AS has_studio_subscription,
    person ->> '$.studio_license_status' AS studio_license_status
FROM (SELECT *, unnest(users) AS person, generate_subscripts(users, 1)::INT AS position FROM published_pages)
