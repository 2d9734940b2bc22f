-- One row per distinct shipment that reaches a run, a job and an invoice line.
WITH s AS (SELECT DISTINCT * FROM shipments),
     i AS (SELECT DISTINCT * FROM invoice_lines)
SELECT s.job_shipment_id, s.sub_job_id, r.job_id, s.invoice_id, s.actual_quantity,
       s.actual_ship_date, s.shipped_amount, i.invoice_quantity, i.invoice_amount,
       w.contract_date, w.location_id AS job_location_id
FROM s
JOIN production_runs r ON r.sub_job_id = s.sub_job_id
JOIN work_orders w ON w.job_id = r.job_id
JOIN i ON i.invoice_id = s.invoice_id
