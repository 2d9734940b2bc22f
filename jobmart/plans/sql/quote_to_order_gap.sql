-- Quantity and price gaps between converted quotes and their jobs.
SELECT q.lead_id, q.job_id, q.quote_qty, w.quantity_ordered,
       CAST(w.quantity_ordered - q.quote_qty AS BIGINT) AS qty_gap,
       q.quote_price, w.unit_price, CAST(w.unit_price - q.quote_price AS DECIMAL(12,2)) AS price_gap
FROM quotes q JOIN work_orders w ON w.job_id = q.job_id
