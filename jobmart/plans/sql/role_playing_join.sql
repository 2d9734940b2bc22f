-- Distinct shipments with requested and actual day ordinals.
WITH s AS (SELECT DISTINCT * FROM shipments),
o AS (SELECT time_id, ROW_NUMBER() OVER (ORDER BY time_id) AS n FROM calendar_days)
SELECT s.job_shipment_id, s.requested_ship_date, s.actual_ship_date,
       o1.n AS requested_workday, o2.n AS actual_workday
FROM s JOIN o o1 ON o1.time_id = s.requested_ship_date JOIN o o2 ON o2.time_id = s.actual_ship_date
