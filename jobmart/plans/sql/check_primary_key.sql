-- First-column values held by two or more rows.
SELECT 'calendar_days' AS table_name, 'duplicate_key' AS rule, CAST(time_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM calendar_days WHERE time_id IS NOT NULL GROUP BY time_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'plant_locations' AS table_name, 'duplicate_key' AS rule, CAST(location_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM plant_locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_classes' AS table_name, 'duplicate_key' AS rule, CAST(sales_class_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM product_classes WHERE sales_class_id IS NOT NULL GROUP BY sales_class_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'machine_types' AS table_name, 'duplicate_key' AS rule, CAST(machine_type_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM machine_types WHERE machine_type_id IS NOT NULL GROUP BY machine_type_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'agents' AS table_name, 'duplicate_key' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM agents WHERE sales_agent_id IS NOT NULL GROUP BY sales_agent_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'duplicate_key' AS rule, CAST(cust_key AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM accounts WHERE cust_key IS NOT NULL GROUP BY cust_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'quotes' AS table_name, 'duplicate_key' AS rule, CAST(lead_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM quotes WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'work_orders' AS table_name, 'duplicate_key' AS rule, CAST(job_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM work_orders WHERE job_id IS NOT NULL GROUP BY job_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'production_runs' AS table_name, 'duplicate_key' AS rule, CAST(sub_job_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM production_runs WHERE sub_job_id IS NOT NULL GROUP BY sub_job_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shipments' AS table_name, 'duplicate_key' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM shipments WHERE job_shipment_id IS NOT NULL GROUP BY job_shipment_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoice_lines' AS table_name, 'duplicate_key' AS rule, CAST(invoice_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM invoice_lines WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'job_changes' AS table_name, 'duplicate_key' AS rule, CAST(change_id AS BIGINT) AS row_key, CAST(COUNT(*) AS BIGINT) AS copies FROM job_changes WHERE change_id IS NOT NULL GROUP BY change_id HAVING COUNT(*) > 1
