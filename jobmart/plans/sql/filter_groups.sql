-- Class and invoice-year groups with positive net returned units.
WITH i AS (SELECT DISTINCT * FROM invoice_lines)
SELECT i.sales_class_id, t.time_year, CAST(SUM(i.quantity_shipped - i.invoice_quantity) AS BIGINT) AS returned_qty
FROM i JOIN calendar_days t ON t.time_id = i.invoice_sent_date
GROUP BY 1, 2 HAVING SUM(i.quantity_shipped - i.invoice_quantity) > 0
