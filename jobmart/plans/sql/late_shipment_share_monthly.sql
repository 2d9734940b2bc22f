-- Share of shipments leaving after the requested date, per location and ship month.
WITH s AS (SELECT DISTINCT * FROM shipments)
SELECT s.location_id, t.time_year, t.time_month, CAST(COUNT(*) AS BIGINT) AS shipments,
       CAST(COUNT(*) FILTER (WHERE s.actual_ship_date > s.requested_ship_date) AS BIGINT) AS late,
       CAST(COUNT(*) FILTER (WHERE s.actual_ship_date > s.requested_ship_date) AS DOUBLE)
         / CAST(COUNT(*) AS DOUBLE) AS late_share
FROM s JOIN plant_locations l ON s.location_id = l.location_id
JOIN calendar_days t ON s.actual_ship_date = t.time_id
GROUP BY 1, 2, 3
