-- Production cost per job; unit cost is an exact quotient rounded once to double.
WITH c AS (
  SELECT r.job_id,
         CAST(SUM(r.cost_labor) AS DECIMAL(38,2)) AS labor_cost,
         CAST(SUM(r.cost_material) AS DECIMAL(38,2)) AS material_cost,
         CAST(SUM(r.machine_hours * m.rate_per_hour) AS DECIMAL(38,4)) AS machine_cost,
         CAST(SUM(r.cost_overhead) AS DECIMAL(38,2)) AS overhead_cost,
         CAST(SUM(r.quantity_produced) AS BIGINT) AS produced_qty
  FROM production_runs r JOIN machine_types m ON r.machine_type_id = m.machine_type_id
  GROUP BY r.job_id)
SELECT w.job_id, w.location_id, l.location_name, t.time_year, t.time_month,
       c.labor_cost, c.material_cost, c.machine_cost, c.overhead_cost,
       CAST(c.labor_cost + c.material_cost + c.machine_cost + c.overhead_cost AS DECIMAL(38,4)) AS total_cost,
       c.produced_qty,
       CAST(CAST((c.labor_cost + c.material_cost + c.machine_cost + c.overhead_cost) * 10000 AS DECIMAL(38,0)) AS DOUBLE)
         / NULLIF(CAST(c.produced_qty * 10000 AS DOUBLE), 0) AS unit_cost
FROM c
JOIN work_orders w ON w.job_id = c.job_id
JOIN plant_locations l ON w.location_id = l.location_id
JOIN calendar_days t ON w.contract_date = t.time_id
