-- Per job: units ordered, produced, shipped, invoiced and shipments not yet invoiced.
WITH s AS (SELECT DISTINCT * FROM shipments),
i AS (SELECT DISTINCT * FROM invoice_lines),
js AS (SELECT r.job_id, s.actual_quantity, s.invoice_id FROM s JOIN production_runs r ON r.sub_job_id = s.sub_job_id),
p AS (SELECT job_id, SUM(quantity_produced) AS produced FROM production_runs GROUP BY 1),
sh AS (SELECT job_id, SUM(actual_quantity) AS shipped, COUNT(*) FILTER (WHERE invoice_id IS NULL) AS uninvoiced
       FROM js GROUP BY 1),
inv AS (SELECT x.job_id, SUM(i.invoice_quantity) AS invoiced
        FROM (SELECT DISTINCT job_id, invoice_id FROM js WHERE invoice_id IS NOT NULL) x
        JOIN i ON i.invoice_id = x.invoice_id GROUP BY 1)
SELECT w.job_id, w.quantity_ordered,
       CAST(COALESCE(p.produced, 0) AS BIGINT) AS produced_qty,
       CAST(COALESCE(sh.shipped, 0) AS BIGINT) AS shipped_qty,
       CAST(COALESCE(sh.uninvoiced, 0) AS BIGINT) AS shipments_uninvoiced,
       CAST(COALESCE(inv.invoiced, 0) AS BIGINT) AS invoiced_qty
FROM work_orders w LEFT JOIN p ON p.job_id = w.job_id
LEFT JOIN sh ON sh.job_id = w.job_id LEFT JOIN inv ON inv.job_id = w.job_id
