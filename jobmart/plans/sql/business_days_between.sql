-- The same rows as the shipment_business_days_late report.
SELECT * FROM ({{shipment_business_days_late}})
