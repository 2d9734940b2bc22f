-- The same rows as the top_margin_jobs report.
SELECT * FROM ({{top_margin_jobs}})
