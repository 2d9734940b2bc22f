-- The same rows as the cumulative_job_amount report.
SELECT * FROM ({{cumulative_job_amount}})
