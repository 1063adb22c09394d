-- uses: current_records
SELECT report_day, report_type, organization_login, product, sku, model,
    sum(try_cast(net_quantity::VARCHAR AS DECIMAL(38, 12))) AS net_quantity,
    sum(try_cast(net_amount::VARCHAR AS DECIMAL(38, 12))) AS net_amount,
    count(*) AS records
FROM current_records
WHERE source = 'billing'
GROUP BY ALL
