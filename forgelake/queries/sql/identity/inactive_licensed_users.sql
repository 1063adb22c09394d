-- uses: roster_entries, audit_rows
WITH roster AS (
    SELECT * FROM roster_entries
    WHERE (enterprise_slug, snapshot_date) IN (
        SELECT (enterprise_slug, max(snapshot_date)) FROM published_pages GROUP BY enterprise_slug
    )
    QUALIFY row_number() OVER (PARTITION BY enterprise_slug, login ORDER BY page_number, position) = 1
), observed AS (
    SELECT * FROM audit_rows
    WHERE record_family = 'audit' AND event_timestamp < TIMESTAMP '2026-10-01'
        AND actor IS NOT NULL AND actor_is_bot IS NOT TRUE
    QUALIFY recency = max(recency) OVER (PARTITION BY document_id)
), activity AS (
    SELECT lower(actor) AS actor, max(event_timestamp) AS last_active_at
    FROM observed
    WHERE coalesce(action, '') NOT IN ('user.login', 'user.failed_login', 'user.two_factor_authentication_failed',
        'org.saml_sso_auth', 'business.saml_sso_response')
    GROUP BY ALL
)
SELECT enterprise_slug, login, snapshot_date, name, license_type, member_roles, enterprise_roles, last_active_at,
    date_sub('day', last_active_at, TIMESTAMP '2026-10-01') AS inactive_days
FROM roster LEFT JOIN activity ON actor = lower(login)
WHERE login IS NOT NULL AND coalesce(last_active_at < TIMESTAMP '2026-10-01' - INTERVAL 90 DAY, true)
