-- Rows whose declared-unique values (all non-null) are shared with another row.
SELECT DISTINCT 'plant_locations' AS table_name, 'unique:location_name' AS rule, CAST(location_id AS BIGINT) AS row_key
FROM plant_locations WHERE location_name IN (
  SELECT location_name FROM plant_locations WHERE location_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT DISTINCT 'calendar_days', 'unique:time_year,time_month,time_day', CAST(c.time_id AS BIGINT)
FROM calendar_days c JOIN (
  SELECT time_year, time_month, time_day FROM calendar_days
  WHERE time_year IS NOT NULL AND time_month IS NOT NULL AND time_day IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(*) > 1) d
  ON c.time_year = d.time_year AND c.time_month = d.time_month AND c.time_day = d.time_day
UNION ALL
SELECT DISTINCT 'quotes', 'unique:job_id', CAST(lead_id AS BIGINT)
FROM quotes WHERE job_id IN (SELECT job_id FROM quotes WHERE job_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
