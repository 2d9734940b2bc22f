-- Violations of every check counted per table and rule.
WITH v AS (
  SELECT table_name, rule, row_key FROM ({{check_not_null}})
  UNION ALL SELECT table_name, rule, row_key FROM ({{check_primary_key}})
  UNION ALL SELECT table_name, rule, row_key FROM ({{check_unique}})
  UNION ALL SELECT table_name, rule, row_key FROM ({{check_foreign_key}})
  UNION ALL SELECT table_name, rule, row_key FROM ({{check_email}})
  UNION ALL SELECT table_name, rule, row_key FROM ({{check_domain}}))
SELECT table_name, rule, CAST(COUNT(*) AS BIGINT) AS violations FROM v GROUP BY 1, 2
