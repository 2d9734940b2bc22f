-- Each location's share of the year's ordered amount.
WITH y AS (SELECT location_name, time_year, CAST(SUM(job_amount) AS DECIMAL(38,2)) AS job_amount
           FROM ({{cumulative_job_amount}}) GROUP BY 1, 2)
SELECT location_name, time_year, job_amount,
       CAST(CAST(job_amount * 100 AS DECIMAL(38,0)) AS DOUBLE)
         / NULLIF(CAST(CAST(SUM(job_amount) OVER (PARTITION BY time_year) * 100 AS DECIMAL(38,0)) AS DOUBLE), 0)
         AS year_share
FROM y
