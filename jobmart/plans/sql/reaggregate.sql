-- Job profit rolled up to location and contract year.
SELECT location_name, time_year, CAST(SUM(profit) AS DECIMAL(38,4)) AS profit,
       CAST(COUNT(job_id) AS BIGINT) AS jobs
FROM ({{job_profit}}) GROUP BY 1, 2
