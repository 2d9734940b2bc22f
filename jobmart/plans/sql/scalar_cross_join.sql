-- The same rows as the load_count_audit report.
SELECT * FROM ({{load_count_audit}})
