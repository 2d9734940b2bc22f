-- Invoiced revenue and total cost per job, each summed to job grain, joined on the job.
WITH s AS (SELECT DISTINCT * FROM shipments),
     i AS (SELECT DISTINCT * FROM invoice_lines),
rev AS (SELECT r.job_id, CAST(SUM(i.invoice_amount) AS DECIMAL(38,2)) AS invoiced_amount
        FROM production_runs r JOIN s ON s.sub_job_id = r.sub_job_id
        JOIN i ON i.invoice_id = s.invoice_id GROUP BY 1),
cost AS (SELECT job_id, CAST(labor_cost + material_cost + machine_cost + overhead_cost AS DECIMAL(38,4)) AS total_cost
         FROM ({{grouped_sum}}))
SELECT rev.job_id, rev.invoiced_amount, cost.total_cost FROM rev JOIN cost ON cost.job_id = rev.job_id
