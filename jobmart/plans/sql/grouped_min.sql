-- Earliest shipment date per job.
SELECT r.job_id, MIN(s.actual_ship_date) AS first_ship_date
FROM shipments s JOIN production_runs r ON r.sub_job_id = s.sub_job_id
JOIN work_orders w ON w.job_id = r.job_id
GROUP BY 1
