-- Production cost sums per job.
SELECT r.job_id,
       CAST(SUM(r.cost_labor) AS DECIMAL(38,2)) AS labor_cost,
       CAST(SUM(r.cost_material) AS DECIMAL(38,2)) AS material_cost,
       CAST(SUM(r.machine_hours * m.rate_per_hour) AS DECIMAL(38,4)) AS machine_cost,
       CAST(SUM(r.cost_overhead) AS DECIMAL(38,2)) AS overhead_cost,
       CAST(SUM(r.quantity_produced) AS BIGINT) AS produced_qty
FROM production_runs r JOIN machine_types m ON r.machine_type_id = m.machine_type_id
GROUP BY r.job_id
