-- Rows of each table after appending the given rows to new empty tables.
SELECT 'calendar_days' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM calendar_days
UNION ALL
SELECT 'plant_locations' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM plant_locations
UNION ALL
SELECT 'product_classes' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM product_classes
UNION ALL
SELECT 'machine_types' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM machine_types
UNION ALL
SELECT 'agents' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM agents
UNION ALL
SELECT 'accounts' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM accounts
UNION ALL
SELECT 'quotes' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM quotes
UNION ALL
SELECT 'work_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM work_orders
UNION ALL
SELECT 'production_runs' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM production_runs
UNION ALL
SELECT 'shipments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shipments
UNION ALL
SELECT 'invoice_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM invoice_lines
UNION ALL
SELECT 'job_changes' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM job_changes
UNION ALL
SELECT 'load_error' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({{load_error_log}})
UNION ALL
SELECT 'financial_summary_sales' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL
SELECT 'financial_summary_cost' AS table_name, CAST(0 AS BIGINT) AS row_count
