-- Returned units and value per invoice location, class and sent month; value
-- per line = returned * amount / invoiced, half away from zero at 6 places,
-- computed in integer micro-units.
WITH i AS (SELECT DISTINCT * FROM invoice_lines),
v AS (
  SELECT i.*, CAST(i.quantity_shipped - i.invoice_quantity AS HUGEINT) AS ret,
         CAST((i.quantity_shipped - i.invoice_quantity) AS HUGEINT)
           * CAST(i.invoice_amount * 100 AS HUGEINT) AS num,
         CAST(i.invoice_quantity AS HUGEINT) * 100 AS den
  FROM i)
SELECT v.location_id, l.location_name, v.sales_class_id, c.sales_class_desc,
       t.time_year, t.time_month,
       CAST(SUM(ret) AS BIGINT) AS returned_qty,
       CAST(SUM(CASE WHEN den = 0 THEN NULL
                     ELSE CAST(SIGN(num) * SIGN(den) * ((2 * ABS(num) * 1000000 + ABS(den)) // (2 * ABS(den)))
                               AS DECIMAL(38,0)) / 1000000 END) AS DECIMAL(38,6)) AS returned_amount
FROM v
JOIN plant_locations l ON v.location_id = l.location_id
JOIN product_classes c ON v.sales_class_id = c.sales_class_id
JOIN calendar_days t ON v.invoice_sent_date = t.time_id
GROUP BY 1, 2, 3, 4, 5, 6
HAVING SUM(ret) > 0
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST
