-- The same rows as the cascade_delete_customers report.
SELECT * FROM ({{cascade_delete_customers}})
