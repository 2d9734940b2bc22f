-- Over-long text and decimals with more integer digits than declared.
SELECT DISTINCT 'plant_locations' AS table_name, 'too_long:location_name' AS rule, CAST(location_id AS BIGINT) AS row_key FROM plant_locations WHERE length(location_name) > 50
UNION ALL
SELECT DISTINCT 'product_classes' AS table_name, 'too_long:sales_class_desc' AS rule, CAST(sales_class_id AS BIGINT) AS row_key FROM product_classes WHERE length(sales_class_desc) > 250
UNION ALL
SELECT DISTINCT 'machine_types' AS table_name, 'too_long:manufacturer' AS rule, CAST(machine_type_id AS BIGINT) AS row_key FROM machine_types WHERE length(manufacturer) > 50
UNION ALL
SELECT DISTINCT 'machine_types' AS table_name, 'too_long:machine_model' AS rule, CAST(machine_type_id AS BIGINT) AS row_key FROM machine_types WHERE length(machine_model) > 10
UNION ALL
SELECT DISTINCT 'agents' AS table_name, 'too_long:sales_agent_name' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key FROM agents WHERE length(sales_agent_name) > 60
UNION ALL
SELECT DISTINCT 'agents' AS table_name, 'too_long:sales_agent_state' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key FROM agents WHERE length(sales_agent_state) > 2
UNION ALL
SELECT DISTINCT 'agents' AS table_name, 'too_long:country' AS rule, CAST(sales_agent_id AS BIGINT) AS row_key FROM agents WHERE length(country) > 25
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'too_long:cust_name' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE length(cust_name) > 50
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'too_long:city' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE length(city) > 25
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'too_long:country' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE length(country) > 25
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'too_long:e_mail_address' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE length(e_mail_address) > 50
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'too_long:cust_state' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE length(cust_state) > 2
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'too_long:zip' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE length(zip) > 10
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'too_long:terms_code' AS rule, CAST(cust_key AS BIGINT) AS row_key FROM accounts WHERE length(terms_code) > 10
UNION ALL
SELECT DISTINCT 'quotes' AS table_name, 'too_long:lead_success' AS rule, CAST(lead_id AS BIGINT) AS row_key FROM quotes WHERE length(lead_success) > 1
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'overflow:cost_labor' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE abs(cost_labor) >= 1000000
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'overflow:cost_material' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE abs(cost_material) >= 1000000
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'overflow:cost_overhead' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE abs(cost_overhead) >= 1000000
UNION ALL
SELECT DISTINCT 'production_runs' AS table_name, 'overflow:sub_job_amount' AS rule, CAST(sub_job_id AS BIGINT) AS row_key FROM production_runs WHERE abs(sub_job_amount) >= 1000000000
UNION ALL
SELECT DISTINCT 'shipments' AS table_name, 'overflow:shipped_amount' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key FROM shipments WHERE abs(shipped_amount) >= 1000000
UNION ALL
SELECT DISTINCT 'invoice_lines' AS table_name, 'overflow:invoice_amount' AS rule, CAST(invoice_id AS BIGINT) AS row_key FROM invoice_lines WHERE abs(invoice_amount) >= 100000000
