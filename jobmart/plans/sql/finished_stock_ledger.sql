-- Monthly stock of finished goods per location, from runs and shipments.
WITH m AS (
  SELECT r.location_id, r.date_prod_end AS day, r.quantity_produced AS produced, 0 AS shipped FROM production_runs r
  UNION ALL
  SELECT s.location_id, s.actual_ship_date, 0, s.actual_quantity FROM (SELECT DISTINCT * FROM shipments) s),
q AS (
  SELECT m.location_id, c.time_year * 100 + c.time_month AS ym, SUM(produced) AS produced, SUM(shipped) AS shipped
  FROM m JOIN calendar_days c ON c.time_id = m.day
  WHERE m.location_id IN (SELECT location_id FROM plant_locations) GROUP BY 1, 2),
g AS (
  SELECT l.location_id, c.time_year, c.time_month, c.ym
  FROM (SELECT location_id, MIN(ym) AS first_ym FROM q GROUP BY 1) l
  JOIN (SELECT DISTINCT time_year, time_month, time_year * 100 + time_month AS ym FROM calendar_days) c
    ON c.ym BETWEEN l.first_ym AND (SELECT MAX(ym) FROM q)),
b AS (
  SELECT g.*, COALESCE(q.produced, 0) AS produced, COALESCE(q.shipped, 0) AS shipped
  FROM g LEFT JOIN q ON q.location_id = g.location_id AND q.ym = g.ym)
SELECT location_id, time_year, time_month,
       CAST(SUM(produced - shipped) OVER w - produced + shipped AS BIGINT) AS opening_qty,
       CAST(produced AS BIGINT) AS produced_qty, CAST(shipped AS BIGINT) AS shipped_qty,
       CAST(SUM(produced - shipped) OVER w AS BIGINT) AS closing_qty
FROM b WINDOW w AS (PARTITION BY location_id ORDER BY ym)
