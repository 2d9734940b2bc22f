-- Actual production cost per location, machine type, class and production-end month.
WITH b AS (SELECT time_year, time_month, MIN(time_id) AS report_begin_date_id, MAX(time_id) AS report_end_date_id
      FROM calendar_days GROUP BY 1, 2),
m AS (SELECT r.location_id, r.machine_type_id, r.sales_class_id, t.time_year, t.time_month,
             CAST(SUM(r.quantity_produced) AS BIGINT) AS actual_units,
             CAST(ROUND(SUM(r.cost_labor), 0) AS DECIMAL(12,0)) AS actual_labor_cost,
             CAST(SUM(r.cost_material) AS DECIMAL(18,2)) AS actual_material_cost,
             CAST(ROUND(SUM(r.machine_hours * m.rate_per_hour), 0) AS DECIMAL(12,0)) AS actual_machine_cost,
             CAST(SUM(r.cost_overhead) AS DECIMAL(18,2)) AS actual_overhead_cost
      FROM production_runs r JOIN machine_types m ON m.machine_type_id = r.machine_type_id
      JOIN calendar_days t ON t.time_id = r.date_prod_end GROUP BY 1, 2, 3, 4, 5)
SELECT ROW_NUMBER() OVER (ORDER BY b.report_begin_date_id, m.location_id, m.machine_type_id, m.sales_class_id)
         AS financial_summary_cost_id,
       m.actual_units, m.actual_labor_cost, m.actual_material_cost, m.actual_machine_cost,
       m.actual_overhead_cost, CAST(NULL AS BIGINT) AS budget_units,
       CAST(NULL AS DECIMAL(12,0)) AS budget_labor_cost, CAST(NULL AS DECIMAL(18,2)) AS budget_material_cost,
       CAST(NULL AS DECIMAL(12,0)) AS budget_machine_cost, CAST(NULL AS DECIMAL(18,2)) AS budget_overhead_cost,
       m.location_id, m.machine_type_id, m.sales_class_id, b.report_begin_date_id, b.report_end_date_id
FROM m JOIN b ON b.time_year = m.time_year AND b.time_month = m.time_month
