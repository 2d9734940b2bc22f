-- The same rows as the load_new_jobs report.
SELECT * FROM ({{load_new_jobs}})
