-- The work_orders table as stored.
SELECT * FROM work_orders
