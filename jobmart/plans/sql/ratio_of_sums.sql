-- Cost per unit produced per location and contract year.
SELECT location_name, time_year,
       CAST(CAST(SUM(total_cost) * 10000 AS DECIMAL(38,0)) AS DOUBLE)
         / NULLIF(CAST(SUM(produced_qty) * 10000 AS DOUBLE), 0) AS unit_cost
FROM ({{subjob_cost_summary}}) GROUP BY 1, 2
