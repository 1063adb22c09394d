-- uses: alert_deliveries
SELECT * FROM alert_deliveries
