-- Distinct shipments after their job's promised date.
WITH s AS (SELECT DISTINCT * FROM shipments)
SELECT s.job_shipment_id, w.job_id, w.date_promised, s.actual_ship_date, s.actual_quantity
FROM s JOIN production_runs r ON r.sub_job_id = s.sub_job_id
JOIN work_orders w ON w.job_id = r.job_id
WHERE s.actual_ship_date > w.date_promised
