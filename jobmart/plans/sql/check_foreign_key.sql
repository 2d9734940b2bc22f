-- Non-null references from facts to dimensions without a parent row.
SELECT DISTINCT 'quotes' AS table_name, 'foreign_key:created_date' AS rule, CAST(x.lead_id AS BIGINT) AS row_key FROM quotes x WHERE x.created_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.created_date)
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'foreign_key:cust_id' AS rule, CAST(x.lead_id AS BIGINT) AS row_key FROM quotes x WHERE x.cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.cust_key = x.cust_id)
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'foreign_key:location_id' AS rule, CAST(x.lead_id AS BIGINT) AS row_key FROM quotes x WHERE x.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plant_locations p WHERE p.location_id = x.location_id)
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'foreign_key:sales_agent_id' AS rule, CAST(x.lead_id AS BIGINT) AS row_key FROM quotes x WHERE x.sales_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents p WHERE p.sales_agent_id = x.sales_agent_id)
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'foreign_key:sales_class_id' AS rule, CAST(x.lead_id AS BIGINT) AS row_key FROM quotes x WHERE x.sales_class_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_classes p WHERE p.sales_class_id = x.sales_class_id)
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'foreign_key:contract_date' AS rule, CAST(x.job_id AS BIGINT) AS row_key FROM work_orders x WHERE x.contract_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.contract_date)
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'foreign_key:sales_agent_id' AS rule, CAST(x.job_id AS BIGINT) AS row_key FROM work_orders x WHERE x.sales_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents p WHERE p.sales_agent_id = x.sales_agent_id)
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'foreign_key:sales_class_id' AS rule, CAST(x.job_id AS BIGINT) AS row_key FROM work_orders x WHERE x.sales_class_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_classes p WHERE p.sales_class_id = x.sales_class_id)
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'foreign_key:location_id' AS rule, CAST(x.job_id AS BIGINT) AS row_key FROM work_orders x WHERE x.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plant_locations p WHERE p.location_id = x.location_id)
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'foreign_key:cust_id_ordered_by' AS rule, CAST(x.job_id AS BIGINT) AS row_key FROM work_orders x WHERE x.cust_id_ordered_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.cust_key = x.cust_id_ordered_by)
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'foreign_key:date_promised' AS rule, CAST(x.job_id AS BIGINT) AS row_key FROM work_orders x WHERE x.date_promised IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.date_promised)
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'foreign_key:date_ship_by' AS rule, CAST(x.job_id AS BIGINT) AS row_key FROM work_orders x WHERE x.date_ship_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.date_ship_by)
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'foreign_key:machine_type_id' AS rule, CAST(x.sub_job_id AS BIGINT) AS row_key FROM production_runs x WHERE x.machine_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM machine_types p WHERE p.machine_type_id = x.machine_type_id)
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'foreign_key:sales_class_id' AS rule, CAST(x.sub_job_id AS BIGINT) AS row_key FROM production_runs x WHERE x.sales_class_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_classes p WHERE p.sales_class_id = x.sales_class_id)
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'foreign_key:date_prod_begin' AS rule, CAST(x.sub_job_id AS BIGINT) AS row_key FROM production_runs x WHERE x.date_prod_begin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.date_prod_begin)
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'foreign_key:date_prod_end' AS rule, CAST(x.sub_job_id AS BIGINT) AS row_key FROM production_runs x WHERE x.date_prod_end IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.date_prod_end)
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'foreign_key:location_id' AS rule, CAST(x.sub_job_id AS BIGINT) AS row_key FROM production_runs x WHERE x.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plant_locations p WHERE p.location_id = x.location_id)
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'foreign_key:cust_id_ordered_by' AS rule, CAST(x.sub_job_id AS BIGINT) AS row_key FROM production_runs x WHERE x.cust_id_ordered_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.cust_key = x.cust_id_ordered_by)
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'foreign_key:sales_class_id' AS rule, CAST(x.job_shipment_id AS BIGINT) AS row_key FROM shipments x WHERE x.sales_class_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_classes p WHERE p.sales_class_id = x.sales_class_id)
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'foreign_key:location_id' AS rule, CAST(x.job_shipment_id AS BIGINT) AS row_key FROM shipments x WHERE x.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plant_locations p WHERE p.location_id = x.location_id)
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'foreign_key:cust_id_ship_to' AS rule, CAST(x.job_shipment_id AS BIGINT) AS row_key FROM shipments x WHERE x.cust_id_ship_to IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.cust_key = x.cust_id_ship_to)
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'foreign_key:actual_ship_date' AS rule, CAST(x.job_shipment_id AS BIGINT) AS row_key FROM shipments x WHERE x.actual_ship_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.actual_ship_date)
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'foreign_key:requested_ship_date' AS rule, CAST(x.job_shipment_id AS BIGINT) AS row_key FROM shipments x WHERE x.requested_ship_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.requested_ship_date)
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'foreign_key:sales_class_id' AS rule, CAST(x.invoice_id AS BIGINT) AS row_key FROM invoice_lines x WHERE x.sales_class_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_classes p WHERE p.sales_class_id = x.sales_class_id)
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'foreign_key:invoice_sent_date' AS rule, CAST(x.invoice_id AS BIGINT) AS row_key FROM invoice_lines x WHERE x.invoice_sent_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.invoice_sent_date)
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'foreign_key:invoice_due_date' AS rule, CAST(x.invoice_id AS BIGINT) AS row_key FROM invoice_lines x WHERE x.invoice_due_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days p WHERE p.time_id = x.invoice_due_date)
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'foreign_key:cust_key' AS rule, CAST(x.invoice_id AS BIGINT) AS row_key FROM invoice_lines x WHERE x.cust_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.cust_key = x.cust_key)
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'foreign_key:sales_agent_id' AS rule, CAST(x.invoice_id AS BIGINT) AS row_key FROM invoice_lines x WHERE x.sales_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents p WHERE p.sales_agent_id = x.sales_agent_id)
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'foreign_key:location_id' AS rule, CAST(x.invoice_id AS BIGINT) AS row_key FROM invoice_lines x WHERE x.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plant_locations p WHERE p.location_id = x.location_id)
