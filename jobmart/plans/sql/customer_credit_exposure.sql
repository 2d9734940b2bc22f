-- Per customer: amount sent by the latest invoice day and not yet due, against the credit limit.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
d AS (SELECT MAX(invoice_sent_date) AS as_of FROM invoice_lines),
o AS (SELECT i.cust_key, CAST(SUM(i.invoice_amount) AS DECIMAL(38,2)) AS open_amount
      FROM i, d WHERE i.invoice_sent_date <= d.as_of AND d.as_of < i.invoice_due_date
      GROUP BY 1)
SELECT o.cust_key, o.open_amount, a.credit_limit,
       CASE WHEN a.credit_limit IS NULL THEN NULL ELSE o.open_amount > a.credit_limit END AS over_limit
FROM o JOIN accounts a ON a.cust_key = o.cust_key
