-- Each distinct staged change with its sorted broken rules.
SELECT change_id, errors, len(errors) = 0 AS passes FROM ({{staged_job_check}})
