-- Counts of one job load: read, distinct, loaded, rejected and per broken rule.
WITH k AS ({{staged_job_check}})
SELECT 'read' AS measure, (SELECT COUNT(*) FROM job_changes) AS row_count
UNION ALL SELECT 'distinct', COUNT(*) FROM k
UNION ALL SELECT 'loaded', COUNT(*) FILTER (WHERE len(errors) = 0) FROM k
UNION ALL SELECT 'rejected', COUNT(*) FILTER (WHERE len(errors) > 0) FROM k
UNION ALL SELECT 'rule:' || e, COUNT(*) FROM (SELECT unnest(errors) AS e FROM k) GROUP BY e
