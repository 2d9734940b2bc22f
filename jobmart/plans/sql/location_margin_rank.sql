-- Annual margin (total profit over total invoiced) per location, ranked within each year.
WITH s AS (SELECT DISTINCT * FROM shipments),
     i AS (SELECT DISTINCT * FROM invoice_lines),
rev AS (SELECT r.job_id, SUM(i.invoice_amount) AS invoiced_amount
        FROM production_runs r JOIN s ON s.sub_job_id = r.sub_job_id
        JOIN i ON i.invoice_id = s.invoice_id GROUP BY r.job_id),
cost AS (SELECT r.job_id, SUM(r.cost_labor) + SUM(r.cost_material)
                + SUM(r.machine_hours * m.rate_per_hour) + SUM(r.cost_overhead) AS total_cost
         FROM production_runs r JOIN machine_types m ON r.machine_type_id = m.machine_type_id
         GROUP BY r.job_id),
y AS (SELECT l.location_name, t.time_year,
             CAST(CAST(SUM(rev.invoiced_amount - cost.total_cost) * 10000 AS DECIMAL(38,0)) AS DOUBLE)
               / NULLIF(CAST(CAST(SUM(rev.invoiced_amount) * 10000 AS DECIMAL(38,0)) AS DOUBLE), 0) AS margin
      FROM rev JOIN cost ON rev.job_id = cost.job_id
      JOIN work_orders w ON w.job_id = rev.job_id
      JOIN plant_locations l ON w.location_id = l.location_id
      JOIN calendar_days t ON w.contract_date = t.time_id
      GROUP BY 1, 2)
SELECT location_name, time_year, margin,
       RANK() OVER (PARTITION BY time_year ORDER BY margin DESC NULLS LAST) AS margin_rank
FROM y
