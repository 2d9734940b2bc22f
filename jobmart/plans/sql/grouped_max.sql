-- Latest late shipment date per job.
SELECT job_id, MAX(actual_ship_date) AS last_ship_date FROM ({{late_shipment_join}}) GROUP BY 1
