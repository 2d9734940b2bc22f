-- Returned units per class description and invoice year, ranked within the year.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
g AS (SELECT c.sales_class_desc, t.time_year,
             CAST(SUM(i.quantity_shipped - i.invoice_quantity) AS BIGINT) AS returned_qty
      FROM i JOIN product_classes c ON i.sales_class_id = c.sales_class_id
      JOIN calendar_days t ON i.invoice_sent_date = t.time_id
      GROUP BY 1, 2 HAVING SUM(i.quantity_shipped - i.invoice_quantity) > 0)
SELECT sales_class_desc, time_year, returned_qty,
       RANK() OVER (PARTITION BY time_year ORDER BY returned_qty DESC) AS return_rank
FROM g
