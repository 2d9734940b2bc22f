-- Jobs with a late shipment per location and promised year.
SELECT l.location_name, t.time_year, CAST(COUNT(g.job_id) AS BIGINT) AS late_jobs
FROM ({{grouped_max}}) g JOIN work_orders w ON w.job_id = g.job_id
JOIN plant_locations l ON l.location_id = w.location_id
JOIN calendar_days t ON t.time_id = w.date_promised
GROUP BY 1, 2
