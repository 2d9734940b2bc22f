-- Job ids for passing staged changes, above the largest existing job id.
SELECT change_id, job_id FROM ({{load_new_jobs}})
