-- uses: payload_fields
-- Every billing and usage envelope with its table, its record key and its first fault.
WITH both_sources AS (
    SELECT 'billing' AS source, line_number AS position, * FROM billing_envelopes
    UNION ALL BY NAME
    SELECT 'usage' AS source, record_index AS position, text_at['enterprise_id'] AS enterprise_id,
        * REPLACE (
            coalesce(user_id, int_at['user_id']) AS user_id,
            coalesce(user_login, text_at['user_login']) AS user_login,
            coalesce(repository_id, int_at['repo_id']) AS repository_id,
            concat_ws('/', text_at['repo_owner_name'], text_at['repo_name']) AS repository_full_name,
            coalesce(team_id, int_at['team_id']) AS team_id,
            coalesce(team_slug, text_at['slug']) AS team_slug
        )
    FROM usage_envelopes LEFT JOIN payload_fields ON payload_sha256 = sha256(raw_payload)
), typed AS (
    SELECT object_path AS bronze_object_path,
        * REPLACE (
            try_cast(report_day AS DATE) AS report_day,
            try_cast(collection_date AS DATE) AS collection_date,
            timezone('UTC', try_cast(collected_at AS TIMESTAMPTZ)) AS collected_at
        )
    FROM both_sources
)
SELECT *,
    CASE
        WHEN source = 'billing' AND report_type IN ('ai_credit', 'premium_request') THEN 'billing_usage_daily'
        WHEN source = 'usage' AND report_type = 'enterprise' THEN 'enterprise_usage_daily'
        WHEN source = 'usage' AND report_type = 'users' THEN 'user_usage_daily'
        WHEN source = 'usage' AND report_type = 'repositories' THEN 'repository_usage_daily'
        WHEN source = 'usage' AND report_type = 'user_teams' THEN 'user_team_memberships_daily'
    END AS table_name,
    sha256(CASE report_type
        WHEN 'enterprise' THEN concat(enterprise_id, '|', report_day)
        WHEN 'users' THEN concat(enterprise_id, '|', report_day, '|', user_id)
        WHEN 'repositories' THEN concat(enterprise_id, '|', report_day, '|', repository_id)
        WHEN 'user_teams' THEN concat(enterprise_id, '|', report_day, '|', user_id, '|', team_id)
        ELSE concat(enterprise_slug, '|', report_type, '|', report_day, '|', organization_login, '|', user_login,
            '|', product, '|', sku, '|', model, '|', unit_type, '|', cost_center_id)
    END) AS record_key,
    CASE
        WHEN report_day IS NULL THEN 'missing_report_day'
        WHEN collection_date IS NULL THEN 'missing_collection_date'
        WHEN raw_payload IS NULL THEN 'missing_raw_payload'
        WHEN NOT json_valid(raw_payload) THEN 'invalid_raw_payload'
        WHEN table_name IS NULL THEN 'unsupported_' || source || '_report_type'
        WHEN source = 'billing' AND product IS NULL THEN 'missing_product'
        WHEN source = 'billing' AND sku IS NULL THEN 'missing_sku'
        WHEN report_type = 'enterprise' AND enterprise_id IS NULL THEN 'missing_enterprise_id'
        WHEN report_type IN ('users', 'user_teams') AND user_id IS NULL THEN 'missing_user_id'
        WHEN report_type = 'repositories' AND repository_id IS NULL THEN 'missing_repository_id'
        WHEN report_type = 'user_teams' AND team_id IS NULL THEN 'missing_team_id'
    END AS fault
FROM typed
