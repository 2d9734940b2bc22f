-- The ten customers with the highest invoiced amount per invoice year, ties kept.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
y AS (SELECT t.time_year, i.cust_key, CAST(SUM(i.invoice_amount) AS DECIMAL(38,2)) AS invoiced_amount
      FROM i JOIN calendar_days t ON t.time_id = i.invoice_sent_date GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY time_year ORDER BY invoiced_amount DESC) AS customer_rank FROM y)
SELECT * FROM r WHERE customer_rank <= 10
