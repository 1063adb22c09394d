-- uses: issue_deliveries
SELECT * FROM issue_deliveries
