-- Jobs with shipments after their promised date: latest late shipment, late
-- units and business days late (difference of calendar row numbers).
WITH s AS (SELECT DISTINCT * FROM shipments),
o AS (SELECT time_id, ROW_NUMBER() OVER (ORDER BY time_id) AS n FROM calendar_days),
late AS (
  SELECT w.job_id, MAX(s.actual_ship_date) AS last_ship_date,
         CAST(SUM(s.actual_quantity) AS BIGINT) AS late_qty
  FROM work_orders w JOIN production_runs r ON r.job_id = w.job_id
  JOIN s ON s.sub_job_id = r.sub_job_id
  WHERE s.actual_ship_date > w.date_promised
  GROUP BY w.job_id)
SELECT w.job_id, w.location_id, l.location_name, w.sales_class_id, c.sales_class_desc,
       w.date_promised, late.last_ship_date, w.quantity_ordered, late.late_qty,
       CAST(o2.n - o1.n AS BIGINT) AS days_late
FROM late JOIN work_orders w ON w.job_id = late.job_id
JOIN product_classes c ON w.sales_class_id = c.sales_class_id
JOIN plant_locations l ON w.location_id = l.location_id
JOIN o o1 ON o1.time_id = w.date_promised
JOIN o o2 ON o2.time_id = late.last_ship_date
