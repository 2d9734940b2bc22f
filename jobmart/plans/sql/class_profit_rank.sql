-- Annual profit and margin per product class of the job, each ranked high to low within the year.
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
  SELECT w.sales_class_id, c.sales_class_desc, t.time_year,
         CAST(SUM(rev.invoiced_amount) AS DECIMAL(38,2)) AS invoiced_amount,
         CAST(SUM(rev.invoiced_amount - cost.total_cost) AS DECIMAL(38,4)) AS profit
  FROM rev JOIN cost ON rev.job_id = cost.job_id
  JOIN work_orders w ON w.job_id = rev.job_id
  JOIN product_classes c ON c.sales_class_id = w.sales_class_id
  JOIN calendar_days t ON w.contract_date = t.time_id
  GROUP BY w.sales_class_id, c.sales_class_desc, t.time_year),
m AS (
  SELECT *, CAST(CAST(profit * 10000 AS DECIMAL(38,0)) AS DOUBLE)
              / NULLIF(CAST(CAST(invoiced_amount * 10000 AS DECIMAL(38,0)) AS DOUBLE), 0) AS margin
  FROM y)
SELECT sales_class_id, sales_class_desc, time_year, invoiced_amount, profit, margin,
       CAST(RANK() OVER (PARTITION BY time_year ORDER BY profit DESC NULLS LAST) AS BIGINT) AS profit_rank,
       CAST(RANK() OVER (PARTITION BY time_year ORDER BY margin DESC NULLS LAST) AS BIGINT) AS margin_rank
FROM m
