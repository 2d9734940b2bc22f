-- Rows read, distinct rows written and repeats dropped per source table.
SELECT 'calendar_days' AS table_name, CAST((SELECT COUNT(*) FROM calendar_days) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM calendar_days)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM calendar_days) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM calendar_days)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'plant_locations' AS table_name, CAST((SELECT COUNT(*) FROM plant_locations) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plant_locations)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM plant_locations) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plant_locations)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'product_classes' AS table_name, CAST((SELECT COUNT(*) FROM product_classes) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_classes)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM product_classes) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_classes)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'machine_types' AS table_name, CAST((SELECT COUNT(*) FROM machine_types) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM machine_types)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM machine_types) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM machine_types)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'agents' AS table_name, CAST((SELECT COUNT(*) FROM agents) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM agents)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM agents) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM agents)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'accounts' AS table_name, CAST((SELECT COUNT(*) FROM accounts) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM accounts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'quotes' AS table_name, CAST((SELECT COUNT(*) FROM quotes) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM quotes)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM quotes) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM quotes)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'work_orders' AS table_name, CAST((SELECT COUNT(*) FROM work_orders) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM work_orders)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM work_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM work_orders)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'production_runs' AS table_name, CAST((SELECT COUNT(*) FROM production_runs) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM production_runs)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM production_runs) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM production_runs)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'shipments' AS table_name, CAST((SELECT COUNT(*) FROM shipments) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shipments)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM shipments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shipments)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'invoice_lines' AS table_name, CAST((SELECT COUNT(*) FROM invoice_lines) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM invoice_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS repeats_dropped
UNION ALL
SELECT 'job_changes' AS table_name, CAST((SELECT COUNT(*) FROM job_changes) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM job_changes)) AS BIGINT) AS rows_written, CAST((SELECT COUNT(*) FROM job_changes) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM job_changes)) AS BIGINT) AS repeats_dropped
