-- Distinct staged changes with their unknown-reference and lead rules.
SELECT change_id, list_filter(errors, lambda e: e IN ('unknown_agent', 'unknown_class', 'unknown_customer',
       'unknown_lead', 'unknown_location', 'lead_taken')) AS lookup_errors
FROM ({{staged_job_check}})
