-- Business days from a converted quote's creation to its job's contract date.
WITH o AS (SELECT time_id, ROW_NUMBER() OVER (ORDER BY time_id) AS n FROM calendar_days)
SELECT q.lead_id, q.job_id, q.created_date, w.contract_date, CAST(o2.n - o1.n AS BIGINT) AS days
FROM quotes q JOIN work_orders w ON w.job_id = q.job_id
JOIN o o1 ON o1.time_id = q.created_date
JOIN o o2 ON o2.time_id = w.contract_date
