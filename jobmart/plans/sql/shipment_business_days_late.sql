-- Per distinct shipment: business days between requested and actual ship date.
WITH s AS (SELECT DISTINCT * FROM shipments),
o AS (SELECT time_id, ROW_NUMBER() OVER (ORDER BY time_id) AS n FROM calendar_days)
SELECT s.job_shipment_id, s.requested_ship_date, s.actual_ship_date,
       CAST(o2.n - o1.n AS BIGINT) AS days_late
FROM s JOIN o o1 ON o1.time_id = s.requested_ship_date
JOIN o o2 ON o2.time_id = s.actual_ship_date
