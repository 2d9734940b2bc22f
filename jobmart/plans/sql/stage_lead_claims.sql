-- Per staged change naming an existing lead: taken flag and the winning change.
SELECT change_id, lead_id, taken, CASE WHEN NOT lead_has_job THEN winner END AS winner_change_id
FROM ({{staged_job_check}}) WHERE lead_ok
