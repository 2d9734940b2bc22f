-- Units and amount ordered but not shipped by the latest ship date, per location and class.
WITH s AS (SELECT DISTINCT * FROM shipments),
d AS (SELECT MAX(actual_ship_date) AS as_of FROM shipments),
shipped AS (
  SELECT r.job_id, SUM(s.actual_quantity) AS units
  FROM s JOIN production_runs r ON r.sub_job_id = s.sub_job_id, d
  WHERE s.actual_ship_date <= d.as_of AND r.job_id IS NOT NULL
  GROUP BY r.job_id),
j AS (
  SELECT w.location_id, w.sales_class_id, w.unit_price,
         GREATEST(w.quantity_ordered - COALESCE(shipped.units, 0), 0) AS open_units
  FROM work_orders w LEFT JOIN shipped ON shipped.job_id = w.job_id, d
  WHERE w.contract_date <= d.as_of)
SELECT location_id, sales_class_id,
       CAST(COUNT(*) AS BIGINT) AS contracted_jobs,
       CAST(COUNT(*) FILTER (WHERE open_units > 0) AS BIGINT) AS open_jobs,
       CAST(SUM(open_units) AS BIGINT) AS backlog_units,
       CAST(SUM(open_units * unit_price) AS DECIMAL(38,2)) AS backlog_amount
FROM j GROUP BY location_id, sales_class_id
