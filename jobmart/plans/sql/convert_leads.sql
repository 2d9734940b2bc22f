-- Quotes with newly loaded jobs' leads converted.
WITH n AS ({{load_new_jobs}})
SELECT q.lead_id, q.quote_qty, q.quote_price,
       CASE WHEN n.job_id IS NOT NULL THEN 'Y' ELSE q.lead_success END AS lead_success,
       COALESCE(n.job_id, q.job_id) AS job_id, q.created_date, q.cust_id, q.location_id,
       q.sales_agent_id, q.sales_class_id
FROM quotes q LEFT JOIN n ON n.lead_id = q.lead_id
