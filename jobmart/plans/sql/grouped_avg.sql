-- Mean job amount per location and month, half away from zero at six places.
SELECT location_name, time_year, time_month, avg_job_amount FROM ({{moving_avg_job_amount}})
