-- uses: pull_request_deliveries
SELECT * FROM pull_request_deliveries
