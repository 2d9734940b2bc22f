-- Each job's earliest shipment date beside its ship-by date.
WITH f AS (SELECT r.job_id, MIN(s.actual_ship_date) AS first_ship_date
           FROM shipments s JOIN production_runs r ON r.sub_job_id = s.sub_job_id GROUP BY 1)
SELECT f.job_id, f.first_ship_date, w.date_ship_by FROM f JOIN work_orders w ON w.job_id = f.job_id
