-- uses: deliveries, job_deliveries
SELECT DISTINCT delivery_id, element.value ->> '$' AS label, workflow_job_id, job.repository_id, status, job.event_at
FROM job_deliveries AS job
    JOIN deliveries USING (delivery_id),
    json_each(deliveries.raw_payload, '$.workflow_job.labels') AS element
WHERE runner_labels IS NOT NULL AND element.type = 'VARCHAR'
