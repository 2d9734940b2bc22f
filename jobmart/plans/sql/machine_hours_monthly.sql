-- Machine hours and cost per machine type and production month, per installed machine.
SELECT r.machine_type_id, t.time_year, t.time_month,
       CAST(SUM(r.machine_hours) AS DECIMAL(38,2)) AS hours,
       CAST(SUM(r.machine_hours * m.rate_per_hour) AS DECIMAL(38,4)) AS machine_cost,
       CAST(CAST(SUM(r.machine_hours) * 100 AS DECIMAL(38,0)) AS DOUBLE)
         / NULLIF(CAST(m.number_of_machines * 100 AS DOUBLE), 0) AS hours_per_machine
FROM production_runs r JOIN machine_types m ON m.machine_type_id = r.machine_type_id
JOIN calendar_days t ON t.time_id = r.date_prod_end
GROUP BY r.machine_type_id, m.number_of_machines, t.time_year, t.time_month
