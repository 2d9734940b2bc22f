-- Jobs with location, class and contract period attached.
SELECT w.job_id, w.location_id, l.location_name, w.sales_class_id, c.sales_class_desc, c.base_price,
       t.time_year, t.time_month, w.quantity_ordered, w.unit_price
FROM work_orders w
JOIN plant_locations l ON w.location_id = l.location_id
JOIN product_classes c ON w.sales_class_id = c.sales_class_id
JOIN calendar_days t ON w.contract_date = t.time_id
