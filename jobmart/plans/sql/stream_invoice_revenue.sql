-- Monthly invoiced units and amount per location and class, re-sent lines once.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
b AS (SELECT time_year, time_month, MIN(time_id) AS report_begin_date_id FROM calendar_days GROUP BY 1, 2)
SELECT i.location_id, i.sales_class_id, b.report_begin_date_id,
       CAST(SUM(i.invoice_quantity) AS BIGINT) AS actual_units,
       CAST(SUM(i.invoice_amount) AS DECIMAL(18,2)) AS actual_amount
FROM i JOIN calendar_days t ON t.time_id = i.invoice_sent_date
JOIN b ON b.time_year = t.time_year AND b.time_month = t.time_month
GROUP BY 1, 2, 3
