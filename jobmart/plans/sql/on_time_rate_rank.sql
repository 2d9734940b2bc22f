-- Over late jobs per location and promised year: count, days late, on-time unit rate, rank.
WITH d AS ({{last_shipment_delays}}),
y AS (SELECT d.location_name, t.time_year, CAST(COUNT(d.job_id) AS BIGINT) AS late_jobs,
             CAST(SUM(d.days_late) AS BIGINT) AS days_late,
             CAST(SUM(d.quantity_ordered - d.late_qty) AS DOUBLE)
               / NULLIF(CAST(SUM(d.quantity_ordered) AS DOUBLE), 0) AS on_time_rate
      FROM d JOIN calendar_days t ON d.date_promised = t.time_id GROUP BY 1, 2)
SELECT location_name, time_year, late_jobs, days_late, on_time_rate,
       RANK() OVER (PARTITION BY time_year ORDER BY on_time_rate DESC NULLS LAST) AS on_time_rank
FROM y
