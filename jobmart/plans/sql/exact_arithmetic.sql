-- Per job: ordered amount and invoiced amount minus total cost, exact.
SELECT w.job_id, CAST(w.quantity_ordered * w.unit_price AS DECIMAL(27,2)) AS job_amount,
       CAST(d.invoiced_amount - d.total_cost AS DECIMAL(38,4)) AS profit
FROM work_orders w JOIN ({{drill_across}}) d ON d.job_id = w.job_id
