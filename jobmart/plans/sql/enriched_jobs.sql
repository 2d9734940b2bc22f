-- Every job with its location, class, agent, customer and contract calendar attributes.
SELECT w.job_id, l.location_name, c.sales_class_desc, a.sales_agent_name, u.cust_name,
       t.time_year, t.time_month, t.time_week, w.quantity_ordered, w.unit_price,
       CAST(w.quantity_ordered * w.unit_price AS DECIMAL(27,2)) AS job_amount
FROM work_orders w
LEFT JOIN plant_locations l ON l.location_id = w.location_id
LEFT JOIN product_classes c ON c.sales_class_id = w.sales_class_id
LEFT JOIN agents a ON a.sales_agent_id = w.sales_agent_id
LEFT JOIN accounts u ON u.cust_key = w.cust_id_ordered_by
LEFT JOIN calendar_days t ON t.time_id = w.contract_date
