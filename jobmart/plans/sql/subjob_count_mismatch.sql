-- Jobs whose count of production runs differs from the sub-jobs they state.
SELECT w.job_id, w.number_of_subjobs, CAST(COALESCE(r.n, 0) AS BIGINT) AS runs_found
FROM work_orders w LEFT JOIN (
  SELECT job_id, COUNT(DISTINCT sub_job_id) AS n FROM production_runs WHERE job_id IS NOT NULL GROUP BY 1) r
  ON r.job_id = w.job_id
WHERE COALESCE(r.n, 0) <> w.number_of_subjobs
