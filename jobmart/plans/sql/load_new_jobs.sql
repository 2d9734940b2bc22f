-- Passing staged changes as new jobs numbered above the largest job id.
WITH k AS ({{staged_job_check}})
SELECT change_id,
       (SELECT COALESCE(MAX(job_id), 0) FROM work_orders) + ROW_NUMBER() OVER (ORDER BY change_id) AS job_id,
       contract_key AS contract_date, sales_agent_id, sales_class_id, location_id, cust_id_ordered_by,
       promised_key AS date_promised, ship_by_key AS date_ship_by, number_of_subjobs,
       CAST(unit_price AS DECIMAL(6,2)) AS unit_price, quantity_ordered, quote_qty, lead_id
FROM k WHERE len(errors) = 0
