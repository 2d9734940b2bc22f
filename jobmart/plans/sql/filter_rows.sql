-- Distinct shipments that left after the requested date with the full requested quantity.
SELECT DISTINCT job_shipment_id, requested_ship_date, actual_ship_date, actual_quantity
FROM shipments WHERE actual_ship_date > requested_ship_date AND actual_quantity = requested_quantity
