-- The same rows as the job_revenue_summary report.
SELECT * FROM ({{job_revenue_summary}}) ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST, 7 NULLS FIRST
