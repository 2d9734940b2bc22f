-- Each invoice line's shipped quantity against the distinct shipments pointing to it.
WITH s AS (SELECT DISTINCT * FROM shipments),
i AS (SELECT DISTINCT * FROM invoice_lines),
g AS (SELECT invoice_id, COUNT(*) AS n, SUM(actual_quantity) AS q FROM s
      WHERE invoice_id IS NOT NULL GROUP BY 1)
SELECT i.invoice_id, i.quantity_shipped, CAST(g.n AS BIGINT) AS shipments,
       CAST(g.q AS BIGINT) AS shipped_by_shipments, CAST(i.quantity_shipped - g.q AS BIGINT) AS difference
FROM i JOIN g ON g.invoice_id = i.invoice_id
