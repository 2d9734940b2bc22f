-- Each job's margin and its percent rank over all jobs, best first.
WITH jp AS ({{job_profit}})
SELECT job_id, location_name, time_year, time_month, margin,
       PERCENT_RANK() OVER (ORDER BY margin DESC NULLS LAST) AS margin_percent_rank
FROM jp
