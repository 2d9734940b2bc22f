-- Each class description's share of the year's returned units.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
g AS (SELECT c.sales_class_desc, t.time_year,
             CAST(SUM(i.quantity_shipped - i.invoice_quantity) AS BIGINT) AS returned_qty
      FROM i JOIN product_classes c ON i.sales_class_id = c.sales_class_id
      JOIN calendar_days t ON i.invoice_sent_date = t.time_id
      GROUP BY 1, 2 HAVING SUM(i.quantity_shipped - i.invoice_quantity) > 0)
SELECT sales_class_desc, time_year, returned_qty,
       CAST(returned_qty AS DOUBLE)
         / NULLIF(CAST(SUM(returned_qty) OVER (PARTITION BY time_year) AS DOUBLE), 0) AS return_share
FROM g
ORDER BY time_year, returned_qty
