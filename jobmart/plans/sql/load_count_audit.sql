-- One row: staged rows and leads, copies included.
SELECT (SELECT COUNT(*) FROM job_changes) AS staged_rows, (SELECT COUNT(*) FROM quotes) AS lead_rows
