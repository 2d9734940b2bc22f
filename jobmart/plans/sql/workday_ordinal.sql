-- Each calendar row numbered from 1 in date order.
SELECT time_id, ROW_NUMBER() OVER (ORDER BY time_id) AS workday FROM calendar_days
