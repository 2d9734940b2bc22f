-- Actual units and amount per location, class and invoice month, with month bounds.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
b AS (SELECT time_year, time_month, MIN(time_id) AS report_begin_date_id, MAX(time_id) AS report_end_date_id
      FROM calendar_days GROUP BY 1, 2),
m AS (SELECT i.location_id, i.sales_class_id, t.time_year, t.time_month,
             CAST(SUM(i.invoice_quantity) AS BIGINT) AS actual_units,
             CAST(SUM(i.invoice_amount) AS DECIMAL(18,2)) AS actual_amount
      FROM i JOIN calendar_days t ON t.time_id = i.invoice_sent_date GROUP BY 1, 2, 3, 4)
SELECT ROW_NUMBER() OVER (ORDER BY b.report_begin_date_id, m.location_id, m.sales_class_id) AS financial_summary_sales_id,
       m.actual_units, m.actual_amount, CAST(NULL AS BIGINT) AS forcast_unit,
       CAST(NULL AS DECIMAL(18,2)) AS forcast_amount, m.location_id, m.sales_class_id,
       b.report_begin_date_id, b.report_end_date_id
FROM m JOIN b ON b.time_year = m.time_year AND b.time_month = m.time_month
