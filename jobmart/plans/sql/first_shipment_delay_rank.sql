-- First-shipment delay days summed per location and ship-by year, worst first.
WITH d AS ({{first_shipment_delays}}),
y AS (SELECT d.location_name, t.time_year, CAST(SUM(d.days_late) AS BIGINT) AS days_late
      FROM d JOIN calendar_days t ON d.date_ship_by = t.time_id GROUP BY 1, 2)
SELECT location_name, time_year, days_late,
       RANK() OVER (PARTITION BY time_year ORDER BY days_late DESC) AS delay_rank,
       DENSE_RANK() OVER (PARTITION BY time_year ORDER BY days_late DESC) AS delay_dense_rank
FROM y
