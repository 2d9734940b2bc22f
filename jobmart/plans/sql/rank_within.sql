-- The same rows as the location_profit_rank report.
SELECT * FROM ({{location_profit_rank}})
