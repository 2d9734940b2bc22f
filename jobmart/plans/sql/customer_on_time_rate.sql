-- Per ship-to customer and ship year: shipments and units, those on or before the requested date, and the rate.
WITH s AS (SELECT DISTINCT * FROM shipments),
y AS (SELECT s.cust_id_ship_to AS cust_key, t.time_year, s.actual_quantity,
             COALESCE(s.actual_ship_date <= s.requested_ship_date, FALSE) AS on_time
      FROM s JOIN calendar_days t ON t.time_id = s.actual_ship_date)
SELECT cust_key, time_year,
       CAST(COUNT(*) AS BIGINT) AS shipments,
       CAST(COUNT(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_shipments,
       CAST(SUM(actual_quantity) AS BIGINT) AS shipped_units,
       CAST(SUM(CASE WHEN on_time THEN actual_quantity ELSE 0 END) AS BIGINT) AS on_time_units,
       CAST(COUNT(*) FILTER (WHERE on_time) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS on_time_rate
FROM y GROUP BY cust_key, time_year
