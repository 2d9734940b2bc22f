-- Jobs whose earliest shipment left after the ship-by date, in business days.
WITH o AS (SELECT time_id, ROW_NUMBER() OVER (ORDER BY time_id) AS n FROM calendar_days),
f AS (
  SELECT r.job_id, MIN(s.actual_ship_date) AS first_ship_date
  FROM production_runs r JOIN shipments s ON s.sub_job_id = r.sub_job_id
  GROUP BY r.job_id)
SELECT w.job_id, w.location_id, l.location_name, w.sales_class_id, c.sales_class_desc,
       w.date_ship_by, f.first_ship_date, CAST(o2.n - o1.n AS BIGINT) AS days_late
FROM f JOIN work_orders w ON w.job_id = f.job_id
JOIN product_classes c ON w.sales_class_id = c.sales_class_id
JOIN plant_locations l ON w.location_id = l.location_id
JOIN o o1 ON o1.time_id = w.date_ship_by
JOIN o o2 ON o2.time_id = f.first_ship_date
WHERE f.first_ship_date > w.date_ship_by
