-- Monthly ordered amount per location and its running total within the year.
WITH m AS (
  SELECT l.location_name, t.time_year, t.time_month,
         CAST(SUM(w.quantity_ordered * w.unit_price) AS DECIMAL(38,2)) AS job_amount
  FROM work_orders w
  JOIN plant_locations l ON w.location_id = l.location_id
  JOIN calendar_days t ON w.contract_date = t.time_id
  GROUP BY 1, 2, 3)
SELECT location_name, time_year, time_month, job_amount,
       CAST(SUM(job_amount) OVER (PARTITION BY location_name, time_year ORDER BY time_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_amount
FROM m
