-- uses: push_deliveries
SELECT * FROM push_deliveries
