-- Actual production cost against budget per location, machine type, class and month.
WITH b AS (SELECT time_year, time_month, MIN(time_id) AS first_day, MAX(time_id) AS last_day
           FROM calendar_days GROUP BY 1, 2),
a AS (SELECT r.location_id, r.machine_type_id, r.sales_class_id, t.time_year, t.time_month,
             SUM(r.quantity_produced) AS units, ROUND(SUM(r.cost_labor), 0) AS labor, SUM(r.cost_material) AS material,
             ROUND(SUM(r.machine_hours * m.rate_per_hour), 0) AS machine, SUM(r.cost_overhead) AS overhead
      FROM production_runs r JOIN machine_types m ON m.machine_type_id = r.machine_type_id
      JOIN calendar_days t ON t.time_id = r.date_prod_end GROUP BY 1, 2, 3, 4, 5),
p AS (SELECT l.location_id, l.machine_type_id, l.sales_class_id, t.time_year, t.time_month,
             SUM(l.budget_units) AS units, SUM(l.budget_labor_cost) AS labor, SUM(l.budget_material_cost) AS material,
             SUM(l.budget_machine_cost) AS machine, SUM(l.budget_overhead_cost) AS overhead
      FROM (SELECT DISTINCT * FROM cost_budgets) l JOIN machine_types m ON m.machine_type_id = l.machine_type_id
      JOIN calendar_days t ON t.time_id = l.report_begin_date_id GROUP BY 1, 2, 3, 4, 5),
j AS (SELECT COALESCE(a.location_id, p.location_id) AS location_id,
             COALESCE(a.machine_type_id, p.machine_type_id) AS machine_type_id,
             COALESCE(a.sales_class_id, p.sales_class_id) AS sales_class_id,
             COALESCE(a.time_year, p.time_year) AS time_year, COALESCE(a.time_month, p.time_month) AS time_month,
             COALESCE(a.units, 0) AS au, COALESCE(a.labor, 0) AS al, COALESCE(a.material, 0) AS am,
             COALESCE(a.machine, 0) AS ac, COALESCE(a.overhead, 0) AS ao,
             COALESCE(p.units, 0) AS bu, COALESCE(p.labor, 0) AS bl, COALESCE(p.material, 0) AS bm,
             COALESCE(p.machine, 0) AS bc, COALESCE(p.overhead, 0) AS bo
      FROM a FULL JOIN p ON a.location_id IS NOT DISTINCT FROM p.location_id
       AND a.machine_type_id = p.machine_type_id AND a.sales_class_id IS NOT DISTINCT FROM p.sales_class_id
       AND a.time_year = p.time_year AND a.time_month = p.time_month)
SELECT location_id, machine_type_id, sales_class_id, b.first_day AS report_begin_date_id,
       b.last_day AS report_end_date_id, CAST(au AS BIGINT) AS actual_units,
       CAST(al AS DECIMAL(12,0)) AS actual_labor_cost, CAST(am AS DECIMAL(18,2)) AS actual_material_cost,
       CAST(ac AS DECIMAL(12,0)) AS actual_machine_cost, CAST(ao AS DECIMAL(18,2)) AS actual_overhead_cost,
       CAST(bu AS BIGINT) AS budget_units, CAST(bl AS DECIMAL(12,0)) AS budget_labor_cost,
       CAST(bm AS DECIMAL(18,2)) AS budget_material_cost, CAST(bc AS DECIMAL(12,0)) AS budget_machine_cost,
       CAST(bo AS DECIMAL(18,2)) AS budget_overhead_cost,
       CAST(al + am + ac + ao - bl - bm - bc - bo AS DECIMAL(38,2)) AS cost_variance,
       CAST(al + am + ac + ao - bl - bm - bc - bo AS DOUBLE) / NULLIF(CAST(bl + bm + bc + bo AS DOUBLE), 0) AS variance_rate
FROM j JOIN b ON b.time_year = j.time_year AND b.time_month = j.time_month
