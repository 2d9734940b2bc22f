-- Shipments whose boxes do not add up to the units shipped.
SELECT DISTINCT 'shipments' AS table_name, 'packing:actual_quantity' AS rule, CAST(job_shipment_id AS BIGINT) AS row_key
FROM shipments
WHERE boxes * quantity_per_box + COALESCE(quantity_per_partial_box, 0) <> actual_quantity
