-- Per job: total cost, units produced and cost per unit (null when nothing was produced).
SELECT job_id, CAST(labor_cost + material_cost + machine_cost + overhead_cost AS DECIMAL(38,4)) AS total_cost,
       produced_qty,
       CAST(CAST((labor_cost + material_cost + machine_cost + overhead_cost) * 10000 AS DECIMAL(38,0)) AS DOUBLE)
         / NULLIF(CAST(produced_qty * 10000 AS DOUBLE), 0) AS unit_cost
FROM ({{grouped_sum}})
