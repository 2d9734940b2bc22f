-- Monthly orders, revenue, cost and gross profit per location, with yearly and company-wide totals.
WITH f AS (
  SELECT location_id, contract_date AS day, quantity_ordered * unit_price AS ordered, 0 AS invoiced, 0 AS cost
  FROM work_orders
  UNION ALL
  SELECT location_id, invoice_sent_date, 0, invoice_amount, 0 FROM (SELECT DISTINCT * FROM invoice_lines)
  UNION ALL
  SELECT r.location_id, r.date_prod_end, 0, 0,
         r.cost_labor + r.cost_material + r.cost_overhead + r.machine_hours * m.rate_per_hour
  FROM production_runs r JOIN machine_types m ON m.machine_type_id = r.machine_type_id),
t AS (
  SELECT f.location_id, c.time_year, c.time_month, SUM(ordered) AS ordered_amount, SUM(invoiced) AS invoiced_amount,
         SUM(cost) AS production_cost
  FROM f JOIN calendar_days c ON c.time_id = f.day
  WHERE f.location_id IN (SELECT location_id FROM plant_locations)
  GROUP BY GROUPING SETS ((f.location_id, c.time_year, c.time_month), (f.location_id, c.time_year),
                          (c.time_year, c.time_month), (c.time_year)))
SELECT *, invoiced_amount - production_cost AS gross_profit,
       CAST(invoiced_amount - production_cost AS DOUBLE) / NULLIF(CAST(invoiced_amount AS DOUBLE), 0) AS margin
FROM t
