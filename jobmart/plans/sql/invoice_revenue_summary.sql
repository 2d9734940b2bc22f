-- Invoiced amount and quantity per job through runs and shipments; an invoice
-- line counts once per distinct shipment pointing to it.
WITH s AS (SELECT DISTINCT * FROM shipments),
     i AS (SELECT DISTINCT * FROM invoice_lines)
SELECT w.job_id, w.location_id, l.location_name, w.unit_price, w.quantity_ordered,
       t.time_year, t.time_month,
       CAST(SUM(i.invoice_amount) AS DECIMAL(38,2)) AS invoiced_amount,
       CAST(SUM(i.invoice_quantity) AS BIGINT) AS invoiced_qty
FROM work_orders w
JOIN production_runs r ON r.job_id = w.job_id
JOIN s ON s.sub_job_id = r.sub_job_id
JOIN i ON i.invoice_id = s.invoice_id
JOIN plant_locations l ON w.location_id = l.location_id
JOIN calendar_days t ON w.contract_date = t.time_id
GROUP BY 1, 2, 3, 4, 5, 6, 7
