-- The ten ordering customers with the highest profit in each contract year, ties kept.
WITH s AS (SELECT DISTINCT * FROM shipments),
     i AS (SELECT DISTINCT * FROM invoice_lines),
rev AS (
  SELECT r.job_id, SUM(i.invoice_amount) AS invoiced_amount
  FROM production_runs r JOIN s ON s.sub_job_id = r.sub_job_id
  JOIN i ON i.invoice_id = s.invoice_id
  GROUP BY r.job_id),
cost AS (
  SELECT r.job_id,
         SUM(r.cost_labor) + SUM(r.cost_material) + SUM(r.machine_hours * m.rate_per_hour)
           + SUM(r.cost_overhead) AS total_cost
  FROM production_runs r JOIN machine_types m ON r.machine_type_id = m.machine_type_id
  GROUP BY r.job_id),
y AS (
  SELECT t.time_year, w.cust_id_ordered_by AS cust_key,
         CAST(SUM(rev.invoiced_amount) AS DECIMAL(38,2)) AS invoiced_amount,
         CAST(SUM(cost.total_cost) AS DECIMAL(38,4)) AS total_cost
  FROM rev JOIN cost ON rev.job_id = cost.job_id
  JOIN work_orders w ON w.job_id = rev.job_id
  JOIN calendar_days t ON w.contract_date = t.time_id
  GROUP BY t.time_year, w.cust_id_ordered_by),
r AS (
  SELECT *, CAST(invoiced_amount - total_cost AS DECIMAL(38,4)) AS profit,
         RANK() OVER (PARTITION BY time_year ORDER BY invoiced_amount - total_cost DESC NULLS LAST) AS profit_rank
  FROM y)
SELECT r.time_year, r.cust_key, a.cust_name, r.invoiced_amount, r.total_cost, r.profit,
       CAST(CAST(r.profit * 10000 AS DECIMAL(38,0)) AS DOUBLE)
         / NULLIF(CAST(CAST(r.invoiced_amount * 10000 AS DECIMAL(38,0)) AS DOUBLE), 0) AS margin,
       CAST(r.profit_rank AS BIGINT) AS profit_rank
FROM r LEFT JOIN accounts a ON a.cust_key = r.cust_key
WHERE r.profit_rank <= 10
