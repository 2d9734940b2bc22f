-- Invoiced amount per sales agent and invoice year, ranked within the year.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
y AS (SELECT i.sales_agent_id, a.sales_agent_name, t.time_year,
             CAST(SUM(i.invoice_amount) AS DECIMAL(38,2)) AS invoiced_amount
      FROM i JOIN agents a ON a.sales_agent_id = i.sales_agent_id
      JOIN calendar_days t ON t.time_id = i.invoice_sent_date
      GROUP BY 1, 2, 3)
SELECT sales_agent_id, sales_agent_name, time_year, invoiced_amount,
       RANK() OVER (PARTITION BY time_year ORDER BY invoiced_amount DESC) AS agent_rank
FROM y
