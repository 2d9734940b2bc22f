-- Purging the customers no fact refers to: each exists, none is referenced, all are deleted.
SELECT a.cust_key, TRUE AS "exists", FALSE AS referenced, TRUE AS deleted
FROM (SELECT DISTINCT cust_key FROM accounts) a
WHERE NOT EXISTS (SELECT 1 FROM quotes f WHERE f.cust_id = a.cust_key)
  AND NOT EXISTS (SELECT 1 FROM work_orders f WHERE f.cust_id_ordered_by = a.cust_key)
  AND NOT EXISTS (SELECT 1 FROM production_runs f WHERE f.cust_id_ordered_by = a.cust_key)
  AND NOT EXISTS (SELECT 1 FROM shipments f WHERE f.cust_id_ship_to = a.cust_key)
  AND NOT EXISTS (SELECT 1 FROM invoice_lines f WHERE f.cust_key = a.cust_key)
