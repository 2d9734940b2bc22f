-- Monthly ordered amount per location beside its year's total.
WITH m AS ({{cumulative_job_amount}})
SELECT location_name, time_year, time_month, job_amount,
       CAST(SUM(job_amount) OVER (PARTITION BY location_name, time_year) AS DECIMAL(38,2)) AS year_amount
FROM m
