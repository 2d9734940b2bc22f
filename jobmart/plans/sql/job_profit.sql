-- Per job: invoiced revenue, production cost, profit and margin; jobs need both.
WITH s AS (SELECT DISTINCT * FROM shipments),
     i AS (SELECT DISTINCT * FROM invoice_lines),
rev AS (
  SELECT r.job_id, CAST(SUM(i.invoice_amount) AS DECIMAL(38,2)) AS invoiced_amount
  FROM production_runs r JOIN s ON s.sub_job_id = r.sub_job_id
  JOIN i ON i.invoice_id = s.invoice_id
  GROUP BY r.job_id),
cost AS (
  SELECT r.job_id,
         CAST(SUM(r.cost_labor) + SUM(r.cost_material) + SUM(r.machine_hours * m.rate_per_hour)
              + SUM(r.cost_overhead) AS DECIMAL(38,4)) AS total_cost
  FROM production_runs r JOIN machine_types m ON r.machine_type_id = m.machine_type_id
  GROUP BY r.job_id)
SELECT w.job_id, w.location_id, l.location_name, t.time_year, t.time_month,
       rev.invoiced_amount, cost.total_cost,
       CAST(rev.invoiced_amount - cost.total_cost AS DECIMAL(38,4)) AS profit,
       CAST(CAST((rev.invoiced_amount - cost.total_cost) * 10000 AS DECIMAL(38,0)) AS DOUBLE)
         / NULLIF(CAST(CAST(rev.invoiced_amount * 10000 AS DECIMAL(38,0)) AS DOUBLE), 0) AS margin
FROM rev JOIN cost ON rev.job_id = cost.job_id
JOIN work_orders w ON w.job_id = rev.job_id
JOIN plant_locations l ON w.location_id = l.location_id
JOIN calendar_days t ON w.contract_date = t.time_id
