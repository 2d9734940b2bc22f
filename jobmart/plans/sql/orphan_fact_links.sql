-- Per link between facts, distinct child rows pointing to no parent.
SELECT * FROM (
  SELECT 'quotes.job_id' AS link, CAST(COUNT(DISTINCT lead_id) AS BIGINT) AS orphans FROM quotes q
  WHERE job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.job_id = q.job_id)
  UNION ALL
  SELECT 'production_runs.job_id', CAST(COUNT(DISTINCT sub_job_id) AS BIGINT) FROM production_runs r
  WHERE job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.job_id = r.job_id)
  UNION ALL
  SELECT 'shipments.sub_job_id', CAST(COUNT(DISTINCT job_shipment_id) AS BIGINT) FROM shipments s
  WHERE sub_job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM production_runs r WHERE r.sub_job_id = s.sub_job_id)
  UNION ALL
  SELECT 'shipments.invoice_id', CAST(COUNT(DISTINCT job_shipment_id) AS BIGINT) FROM shipments s
  WHERE invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice_lines i WHERE i.invoice_id = s.invoice_id)
) WHERE orphans > 0
