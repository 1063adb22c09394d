-- uses: monthly_rows
SELECT * FROM monthly_rows
WHERE outcome = 'stored'
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY run DESC NULLS LAST) = 1
