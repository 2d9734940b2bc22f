-- Ordered quantity and amount per location, class and contract month.
SELECT w.location_id, l.location_name, w.sales_class_id, c.sales_class_desc,
       t.time_year, t.time_month, c.base_price,
       CAST(SUM(w.quantity_ordered) AS BIGINT) AS ordered_qty,
       CAST(SUM(w.quantity_ordered * w.unit_price) AS DECIMAL(38,2)) AS job_amount
FROM work_orders w
JOIN plant_locations l ON w.location_id = l.location_id
JOIN product_classes c ON w.sales_class_id = c.sales_class_id
JOIN calendar_days t ON w.contract_date = t.time_id
GROUP BY 1, 2, 3, 4, 5, 6, 7
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST,
         6 NULLS FIRST, 7 NULLS FIRST
