-- Monthly mean job amount per location (half-up at 6 places, in integer
-- arithmetic) and the mean of the last 12 such monthly rows.
WITH m AS (
  SELECT l.location_name, t.time_year, t.time_month,
         CAST(SUM(w.quantity_ordered * w.unit_price) * 100 AS HUGEINT) AS cents, COUNT(*) AS n
  FROM work_orders w
  JOIN plant_locations l ON w.location_id = l.location_id
  JOIN calendar_days t ON w.contract_date = t.time_id
  GROUP BY 1, 2, 3),
a AS (
  SELECT location_name, time_year, time_month,
         -- micro-units of the mean, rounded half away from zero
         CASE WHEN cents >= 0 THEN (cents * 10000 * 2 + n) // (2 * n)
              ELSE -((-cents * 10000 * 2 + n) // (2 * n)) END AS micros
  FROM m)
SELECT location_name, time_year, time_month,
       CAST(micros AS DECIMAL(38,0)) / 1000000 AS avg_job_amount,
       CAST(SUM(micros) OVER w AS DOUBLE) / CAST(COUNT(*) OVER w * 1000000 AS DOUBLE) AS moving_avg_amount
FROM a
WINDOW w AS (PARTITION BY location_name ORDER BY time_year, time_month
             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
