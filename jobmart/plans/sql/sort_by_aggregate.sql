-- Yearly ordered amount per location, sorted by year then amount.
SELECT location_name, time_year, job_amount FROM ({{ratio_to_report}})
ORDER BY time_year, job_amount, location_name
