-- Jobs reduced to the delay-report columns, with the ordered amount.
SELECT job_id, location_id, sales_class_id, date_promised, quantity_ordered,
       CAST(quantity_ordered * unit_price AS DECIMAL(27,2)) AS job_amount
FROM work_orders
