-- uses: job_deliveries
SELECT * FROM job_deliveries
