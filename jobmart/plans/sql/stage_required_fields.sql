-- Distinct staged changes with the required columns they leave null.
WITH c AS (SELECT DISTINCT * FROM job_changes)
SELECT change_id, list_sort(list_filter([
  CASE WHEN contract_date IS NULL THEN 'contract_date' END,
  CASE WHEN date_promised IS NULL THEN 'date_promised' END,
  CASE WHEN date_ship_by IS NULL THEN 'date_ship_by' END,
  CASE WHEN sales_agent_id IS NULL THEN 'sales_agent_id' END,
  CASE WHEN sales_class_id IS NULL THEN 'sales_class_id' END,
  CASE WHEN location_id IS NULL THEN 'location_id' END,
  CASE WHEN cust_id_ordered_by IS NULL THEN 'cust_id_ordered_by' END,
  CASE WHEN number_of_subjobs IS NULL THEN 'number_of_subjobs' END,
  CASE WHEN unit_price IS NULL THEN 'unit_price' END,
  CASE WHEN quantity_ordered IS NULL THEN 'quantity_ordered' END,
  CASE WHEN quote_qty IS NULL THEN 'quote_qty' END,
  CASE WHEN lead_id IS NULL THEN 'lead_id' END], lambda x: x IS NOT NULL)) AS missing_columns
FROM c
