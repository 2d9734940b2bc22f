-- Rows appended to new empty leads and staging tables, and the rows they then hold.
SELECT 'quotes' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_appended, CAST(COUNT(*) AS BIGINT) AS rows_in_table FROM quotes
UNION ALL
SELECT 'job_changes', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM job_changes
