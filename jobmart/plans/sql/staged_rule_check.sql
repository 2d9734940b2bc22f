-- Every distinct staged change with parsed date keys and the rules it breaks
-- other than lead claims (building block of the load checks).
WITH c AS (SELECT DISTINCT * FROM job_changes),
p AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(regexp_replace(contract_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(strftime(try_strptime(regexp_replace(contract_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'), '%Y%m%d') AS BIGINT) END AS ck,
    CASE WHEN regexp_full_match(regexp_replace(date_promised, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(strftime(try_strptime(regexp_replace(date_promised, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'), '%Y%m%d') AS BIGINT) END AS pk,
    CASE WHEN regexp_full_match(regexp_replace(date_ship_by, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(strftime(try_strptime(regexp_replace(date_ship_by, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'), '%Y%m%d') AS BIGINT) END AS sk
  FROM c),
r AS (
  SELECT p.*,
    (SELECT time_id FROM calendar_days WHERE time_id = p.ck) AS contract_key,
    (SELECT time_id FROM calendar_days WHERE time_id = p.pk) AS promised_key,
    (SELECT time_id FROM calendar_days WHERE time_id = p.sk) AS ship_by_key,
    EXISTS (SELECT 1 FROM agents a WHERE a.sales_agent_id = p.sales_agent_id) AS agent_ok,
    EXISTS (SELECT 1 FROM product_classes x WHERE x.sales_class_id = p.sales_class_id) AS class_ok,
    EXISTS (SELECT 1 FROM plant_locations x WHERE x.location_id = p.location_id) AS location_ok,
    EXISTS (SELECT 1 FROM accounts x WHERE x.cust_key = p.cust_id_ordered_by) AS customer_ok,
    EXISTS (SELECT 1 FROM quotes q WHERE q.lead_id = p.lead_id) AS lead_ok,
    EXISTS (SELECT 1 FROM quotes q WHERE q.lead_id = p.lead_id AND q.job_id IS NOT NULL) AS lead_has_job
  FROM p)
SELECT r.*,
  list_filter([
    CASE WHEN contract_date IS NULL THEN 'missing_contract_date' END,
    CASE WHEN date_promised IS NULL THEN 'missing_date_promised' END,
    CASE WHEN date_ship_by IS NULL THEN 'missing_date_ship_by' END,
    CASE WHEN sales_agent_id IS NULL THEN 'missing_sales_agent_id' END,
    CASE WHEN sales_class_id IS NULL THEN 'missing_sales_class_id' END,
    CASE WHEN location_id IS NULL THEN 'missing_location_id' END,
    CASE WHEN cust_id_ordered_by IS NULL THEN 'missing_cust_id_ordered_by' END,
    CASE WHEN number_of_subjobs IS NULL THEN 'missing_number_of_subjobs' END,
    CASE WHEN unit_price IS NULL THEN 'missing_unit_price' END,
    CASE WHEN quantity_ordered IS NULL THEN 'missing_quantity_ordered' END,
    CASE WHEN quote_qty IS NULL THEN 'missing_quote_qty' END,
    CASE WHEN lead_id IS NULL THEN 'missing_lead_id' END,
    CASE WHEN contract_date IS NOT NULL AND contract_key IS NULL THEN 'bad_contract_date' END,
    CASE WHEN date_promised IS NOT NULL AND promised_key IS NULL THEN 'bad_date_promised' END,
    CASE WHEN date_ship_by IS NOT NULL AND ship_by_key IS NULL THEN 'bad_date_ship_by' END,
    CASE WHEN sales_agent_id IS NOT NULL AND NOT agent_ok THEN 'unknown_agent' END,
    CASE WHEN sales_class_id IS NOT NULL AND NOT class_ok THEN 'unknown_class' END,
    CASE WHEN location_id IS NOT NULL AND NOT location_ok THEN 'unknown_location' END,
    CASE WHEN cust_id_ordered_by IS NOT NULL AND NOT customer_ok THEN 'unknown_customer' END,
    CASE WHEN lead_id IS NOT NULL AND NOT lead_ok THEN 'unknown_lead' END,
    CASE WHEN contract_key IS NOT NULL AND promised_key IS NOT NULL AND ship_by_key IS NOT NULL
              AND NOT (contract_key < ship_by_key AND ship_by_key < promised_key) THEN 'date_order' END,
    CASE WHEN unit_price <= 0 OR quantity_ordered <= 0 OR number_of_subjobs <= 0 THEN 'bad_value' END
  ], lambda x: x IS NOT NULL) AS other_errors
FROM r
