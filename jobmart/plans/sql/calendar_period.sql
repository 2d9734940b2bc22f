-- Distinct invoice lines with the year and month of their sent date.
WITH i AS (SELECT DISTINCT * FROM invoice_lines)
SELECT i.invoice_id, i.invoice_sent_date, t.time_year, t.time_month
FROM i JOIN calendar_days t ON t.time_id = i.invoice_sent_date
