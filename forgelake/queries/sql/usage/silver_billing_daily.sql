-- uses: current_records
SELECT record_key AS billing_usage_key, report_day, report_type, enterprise_slug, organization_login, user_login,
    product, sku, model, unit_type,
    try_cast(COLUMNS('^price_per_unit$|_quantity$|_amount$')::VARCHAR AS DECIMAL(38, 12)),
    cost_center_id, cost_center_name, collection_date, collected_at, raw_payload, bronze_object_path
FROM current_records
WHERE source = 'billing'
