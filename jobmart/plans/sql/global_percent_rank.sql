-- The same rows as the job_margin_percent_rank report.
SELECT * FROM ({{job_margin_percent_rank}})
