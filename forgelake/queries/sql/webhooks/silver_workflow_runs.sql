-- uses: run_deliveries
SELECT * FROM run_deliveries
