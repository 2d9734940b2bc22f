-- Machine hours per machine type and month, each run spread evenly over its business days,
-- against installed machines x business days x 8 hours.
WITH cal AS (SELECT time_id, time_year, time_month,
                    ROW_NUMBER() OVER (ORDER BY time_id) AS workday
             FROM calendar_days),
m AS (SELECT time_year, time_month, MIN(workday) AS first_day, MAX(workday) AS last_day,
             COUNT(*) AS business_days
      FROM cal GROUP BY time_year, time_month),
r AS (SELECT p.machine_type_id, p.machine_hours,
             LEAST(b.workday, e.workday) AS lo, GREATEST(b.workday, e.workday) AS hi
      FROM production_runs p
      JOIN cal b ON b.time_id = p.date_prod_begin
      JOIN cal e ON e.time_id = p.date_prod_end),
s AS (SELECT r.machine_type_id, m.time_year, m.time_month, m.business_days,
             CAST(r.machine_hours AS DOUBLE) * CAST(LEAST(r.hi, m.last_day) - GREATEST(r.lo, m.first_day) + 1 AS DOUBLE)
               / CAST(r.hi - r.lo + 1 AS DOUBLE) AS hours
      FROM r JOIN m ON m.first_day <= r.hi AND m.last_day >= r.lo),
g AS (SELECT machine_type_id, time_year, time_month, business_days, SUM(hours) AS machine_hours
      FROM s GROUP BY machine_type_id, time_year, time_month, business_days)
SELECT g.machine_type_id, g.time_year, g.time_month, g.machine_hours,
       CAST(g.business_days AS BIGINT) AS business_days,
       CAST(t.number_of_machines * g.business_days * 8 AS DOUBLE) AS available_hours,
       g.machine_hours / NULLIF(CAST(t.number_of_machines * g.business_days * 8 AS DOUBLE), 0) AS utilization
FROM g JOIN machine_types t ON t.machine_type_id = g.machine_type_id
