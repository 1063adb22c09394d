WITH latest AS (
    SELECT *, try_cast(report_day AS DATE) AS usage_day, try_cast(collection_date AS DATE) AS collected_on
    FROM billing_envelopes
    WHERE report_type IN ('ai_credit', 'premium_request') AND usage_day IS NOT NULL
    QUALIFY collected_on = max(collected_on) OVER (PARTITION BY enterprise_slug, usage_day, report_type)
)
SELECT usage_day, report_type, organization_login, product, sku, model,
    sum(try_cast(net_quantity::VARCHAR AS DECIMAL(38, 12))) AS net_quantity,
    sum(try_cast(net_amount::VARCHAR AS DECIMAL(38, 12))) AS net_amount,
    count(*) AS source_rows
FROM latest
GROUP BY ALL
