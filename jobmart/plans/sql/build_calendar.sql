-- Monday-to-Friday calendar spanning every valid date key of the five fact tables.
WITH k AS (
  SELECT created_date AS k FROM quotes
  UNION ALL SELECT contract_date FROM work_orders UNION ALL SELECT date_promised FROM work_orders
  UNION ALL SELECT date_ship_by FROM work_orders UNION ALL SELECT date_prod_begin FROM production_runs
  UNION ALL SELECT date_prod_end FROM production_runs UNION ALL SELECT actual_ship_date FROM shipments
  UNION ALL SELECT requested_ship_date FROM shipments UNION ALL SELECT invoice_sent_date FROM invoice_lines
  UNION ALL SELECT invoice_due_date FROM invoice_lines),
d AS (SELECT CAST(try_strptime(lpad(CAST(k AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d FROM k WHERE k IS NOT NULL),
s AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM d),
g AS (SELECT CAST(x AS DATE) AS d FROM s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS t(x))
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS time_id, CAST(year(d) AS BIGINT) AS time_year,
       CAST(quarter(d) AS BIGINT) AS time_quarter, CAST(month(d) AS BIGINT) AS time_month,
       CAST(day(d) AS BIGINT) AS time_day, CAST(weekofyear(d) AS BIGINT) AS time_week
FROM g WHERE isodow(d) BETWEEN 1 AND 5
