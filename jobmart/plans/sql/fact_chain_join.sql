-- The same rows as the invoiced_shipment_lines report.
SELECT * FROM ({{invoiced_shipment_lines}})
