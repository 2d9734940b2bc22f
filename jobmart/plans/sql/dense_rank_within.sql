-- Late jobs per location and year, densely ranked within the year.
SELECT location_name, time_year, late_jobs,
       DENSE_RANK() OVER (PARTITION BY time_year ORDER BY late_jobs DESC) AS late_rank
FROM ({{grouped_count}})
