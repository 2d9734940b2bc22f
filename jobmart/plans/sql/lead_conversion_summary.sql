-- Leads, converted leads and conversion rate per agent and quote year.
SELECT q.sales_agent_id, t.time_year, CAST(COUNT(*) AS BIGINT) AS leads,
       CAST(COUNT(q.job_id) AS BIGINT) AS converted,
       CAST(COUNT(q.job_id) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS conversion_rate
FROM quotes q JOIN calendar_days t ON t.time_id = q.created_date
GROUP BY 1, 2
