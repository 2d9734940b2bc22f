-- Nulls in required columns, one row per table, rule and row key.
SELECT DISTINCT 'calendar_days' AS table_name, 'not_null:time_id' AS rule, CAST(time_id AS BIGINT) AS row_key FROM calendar_days WHERE time_id IS NULL
UNION ALL
SELECT DISTINCT 'calendar_days' AS table_name, 'not_null:time_year' AS rule, CAST(time_id AS BIGINT) AS row_key FROM calendar_days WHERE time_year IS NULL
UNION ALL
SELECT DISTINCT 'calendar_days' AS table_name, 'not_null:time_quarter' AS rule, CAST(time_id AS BIGINT) AS row_key FROM calendar_days WHERE time_quarter IS NULL
UNION ALL
SELECT DISTINCT 'calendar_days' AS table_name, 'not_null:time_month' AS rule, CAST(time_id AS BIGINT) AS row_key FROM calendar_days WHERE time_month IS NULL
UNION ALL
SELECT DISTINCT 'calendar_days' AS table_name, 'not_null:time_day' AS rule, CAST(time_id AS BIGINT) AS row_key FROM calendar_days WHERE time_day IS NULL
UNION ALL
SELECT DISTINCT 'calendar_days' AS table_name, 'not_null:time_week' AS rule, CAST(time_id AS BIGINT) AS row_key FROM calendar_days WHERE time_week IS NULL
UNION ALL
SELECT DISTINCT 'plant_locations' AS table_name, 'not_null:location_id' AS rule, CAST(location_id AS BIGINT) AS row_key FROM plant_locations WHERE location_id IS NULL
UNION ALL
SELECT DISTINCT 'plant_locations' AS table_name, 'not_null:location_name' AS rule, CAST(location_id AS BIGINT) AS row_key FROM plant_locations WHERE location_name IS NULL
UNION ALL
SELECT DISTINCT 'product_classes' AS table_name, 'not_null:sales_class_id' AS rule, CAST(sales_class_id AS BIGINT) AS row_key FROM product_classes WHERE sales_class_id IS NULL
UNION ALL
SELECT DISTINCT 'product_classes' AS table_name, 'not_null:base_price' AS rule, CAST(sales_class_id AS BIGINT) AS row_key FROM product_classes WHERE base_price IS NULL
UNION ALL
SELECT DISTINCT 'machine_types' AS table_name, 'not_null:machine_type_id' AS rule, CAST(machine_type_id AS BIGINT) AS row_key FROM machine_types WHERE machine_type_id IS NULL
UNION ALL
SELECT DISTINCT 'machine_types' AS table_name, 'not_null:manufacturer' AS rule, CAST(machine_type_id AS BIGINT) AS row_key FROM machine_types WHERE manufacturer IS NULL
UNION ALL
SELECT DISTINCT 'machine_types' AS table_name, 'not_null:machine_model' AS rule, CAST(machine_type_id AS BIGINT) AS row_key FROM machine_types WHERE machine_model IS NULL
UNION ALL
SELECT DISTINCT 'machine_types' AS table_name, 'not_null:rate_per_hour' AS rule, CAST(machine_type_id AS BIGINT) AS row_key FROM machine_types WHERE rate_per_hour IS NULL
UNION ALL
SELECT DISTINCT 'machine_types' AS table_name, 'not_null:number_of_machines' AS rule, CAST(machine_type_id AS BIGINT) AS row_key FROM machine_types WHERE number_of_machines IS NULL
UNION ALL
SELECT DISTINCT 'agents' AS table_name, 'not_null:sales_agent_id' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key FROM agents WHERE sales_agent_id IS NULL
UNION ALL
SELECT DISTINCT 'agents' AS table_name, 'not_null:sales_agent_name' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key FROM agents WHERE sales_agent_name IS NULL
UNION ALL
SELECT DISTINCT 'agents' AS table_name, 'not_null:sales_agent_state' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key FROM agents WHERE sales_agent_state IS NULL
UNION ALL
SELECT DISTINCT 'agents' AS table_name, 'not_null:country' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key FROM agents WHERE country IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:cust_key' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE cust_key IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:cust_name' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE cust_name IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:city' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE city IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:country' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE country IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:e_mail_address' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE e_mail_address IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:cust_state' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE cust_state IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:zip' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE zip IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'not_null:terms_code' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE terms_code IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:lead_id' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE lead_id IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:quote_qty' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE quote_qty IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:quote_price' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE quote_price IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:lead_success' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE lead_success IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:created_date' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE created_date IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:cust_id' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE cust_id IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:location_id' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE location_id IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:sales_agent_id' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE sales_agent_id IS NULL
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'not_null:sales_class_id' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE sales_class_id IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:job_id' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE job_id IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:sales_agent_id' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE sales_agent_id IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:location_id' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE location_id IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:cust_id_ordered_by' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE cust_id_ordered_by IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:number_of_subjobs' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE number_of_subjobs IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:unit_price' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE unit_price IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:quantity_ordered' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE quantity_ordered IS NULL
UNION ALL
SELECT DISTINCT 'work_orders' AS table_name, 'not_null:quote_qty' AS rule, CAST(job_id AS BIGINT) AS row_key FROM work_orders WHERE quote_qty IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:sub_job_id' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE sub_job_id IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:cost_labor' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE cost_labor IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:cost_material' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE cost_material IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:cost_overhead' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE cost_overhead IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:machine_hours' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE machine_hours IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:quantity_produced' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE quantity_produced IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:sub_job_amount' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE sub_job_amount IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:job_id' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE job_id IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:machine_type_id' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE machine_type_id IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:sales_class_id' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE sales_class_id IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:date_prod_begin' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE date_prod_begin IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:date_prod_end' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE date_prod_end IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:location_id' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE location_id IS NULL
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'not_null:cust_id_ordered_by' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE cust_id_ordered_by IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:job_shipment_id' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE job_shipment_id IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:actual_quantity' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE actual_quantity IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:requested_quantity' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE requested_quantity IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:boxes' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE boxes IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:quantity_per_box' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE quantity_per_box IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:shipped_amount' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE shipped_amount IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:sub_job_id' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE sub_job_id IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:sales_class_id' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE sales_class_id IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:location_id' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE location_id IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:cust_id_ship_to' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE cust_id_ship_to IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:actual_ship_date' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE actual_ship_date IS NULL
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'not_null:requested_ship_date' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE requested_ship_date IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:invoice_id' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE invoice_id IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:invoice_quantity' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE invoice_quantity IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:invoice_amount' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE invoice_amount IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:quantity_shipped' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE quantity_shipped IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:sales_class_id' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE sales_class_id IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:invoice_sent_date' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE invoice_sent_date IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:invoice_due_date' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE invoice_due_date IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:cust_key' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE cust_key IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:sales_agent_id' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE sales_agent_id IS NULL
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'not_null:location_id' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE location_id IS NULL
UNION ALL
SELECT DISTINCT 'job_changes' AS table_name, 'not_null:change_id' AS rule, CAST(change_id AS BIGINT) AS row_key FROM job_changes WHERE change_id IS NULL
