-- The same rows as the moving_avg_job_amount report.
SELECT * FROM ({{moving_avg_job_amount}})
