-- Per job: first run, shipment and invoice dates, and business days from the contract date to each.
WITH s AS (SELECT DISTINCT * FROM shipments),
i AS (SELECT DISTINCT * FROM invoice_lines),
cal AS (SELECT time_id, ROW_NUMBER() OVER (ORDER BY time_id) AS workday FROM calendar_days),
r AS (SELECT s.sub_job_id, MIN(s.actual_ship_date) AS first_ship_date,
             MIN(i.invoice_sent_date) AS first_invoice_date
      FROM s LEFT JOIN i ON i.invoice_id = s.invoice_id
      GROUP BY s.sub_job_id),
j AS (SELECT p.job_id, MIN(p.date_prod_begin) AS first_run_date,
             MIN(r.first_ship_date) AS first_ship_date, MIN(r.first_invoice_date) AS first_invoice_date
      FROM production_runs p LEFT JOIN r ON r.sub_job_id = p.sub_job_id
      WHERE p.job_id IS NOT NULL
      GROUP BY p.job_id)
SELECT w.job_id, w.location_id, w.contract_date, j.first_run_date, j.first_ship_date, j.first_invoice_date,
       CAST(fr.workday - c.workday AS BIGINT) AS days_to_first_run,
       CAST(fs.workday - c.workday AS BIGINT) AS days_to_first_shipment,
       CAST(fi.workday - c.workday AS BIGINT) AS days_to_first_invoice
FROM work_orders w
LEFT JOIN j ON j.job_id = w.job_id
LEFT JOIN cal c ON c.time_id = w.contract_date
LEFT JOIN cal fr ON fr.time_id = j.first_run_date
LEFT JOIN cal fs ON fs.time_id = j.first_ship_date
LEFT JOIN cal fi ON fi.time_id = j.first_invoice_date
