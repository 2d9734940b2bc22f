-- Requested and shipped units per location and ship month, fill rate and short shipments.
WITH s AS (SELECT DISTINCT * FROM shipments)
SELECT s.location_id, t.time_year, t.time_month,
       CAST(SUM(s.requested_quantity) AS BIGINT) AS requested_units,
       CAST(SUM(s.actual_quantity) AS BIGINT) AS shipped_units,
       CAST(COUNT(*) FILTER (WHERE s.actual_quantity < s.requested_quantity) AS BIGINT) AS short_shipments,
       CAST(SUM(s.actual_quantity) AS DOUBLE) / NULLIF(CAST(SUM(s.requested_quantity) AS DOUBLE), 0) AS fill_rate
FROM s JOIN calendar_days t ON t.time_id = s.actual_ship_date
GROUP BY 1, 2, 3
