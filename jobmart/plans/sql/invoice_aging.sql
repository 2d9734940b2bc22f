-- Per customer: amount sent by the latest invoice day, in buckets of calendar days past the due date.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
d AS (SELECT MAX(invoice_sent_date) AS as_of FROM invoice_lines),
l AS (SELECT i.cust_key, i.invoice_amount AS amount,
             COALESCE(date_diff('day',
                 try_strptime(lpad(CAST(i.invoice_due_date AS VARCHAR), 8, '0'), '%Y%m%d'),
                 try_strptime(lpad(CAST(d.as_of AS VARCHAR), 8, '0'), '%Y%m%d')), 0) AS late
      FROM i, d WHERE i.invoice_sent_date <= d.as_of),
o AS (SELECT cust_key,
             CAST(SUM(CASE WHEN late <= 0 THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS not_due,
             CAST(SUM(CASE WHEN late BETWEEN 1 AND 30 THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS due_1_30,
             CAST(SUM(CASE WHEN late BETWEEN 31 AND 60 THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS due_31_60,
             CAST(SUM(CASE WHEN late BETWEEN 61 AND 90 THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS due_61_90,
             CAST(SUM(CASE WHEN late >= 91 THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS due_over_90,
             CAST(SUM(amount) AS DECIMAL(38,2)) AS open_amount
      FROM l GROUP BY cust_key)
SELECT o.cust_key, a.cust_name, o.not_due, o.due_1_30, o.due_31_60, o.due_61_90, o.due_over_90, o.open_amount
FROM o JOIN accounts a ON a.cust_key = o.cust_key
