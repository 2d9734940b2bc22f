-- Staged text dates as calendar keys with status ok, missing or bad.
SELECT change_id,
  contract_key, CASE WHEN contract_date IS NULL THEN 'missing' WHEN contract_key IS NOT NULL THEN 'ok' ELSE 'bad' END AS contract_status,
  promised_key, CASE WHEN date_promised IS NULL THEN 'missing' WHEN promised_key IS NOT NULL THEN 'ok' ELSE 'bad' END AS promised_status,
  ship_by_key, CASE WHEN date_ship_by IS NULL THEN 'missing' WHEN ship_by_key IS NOT NULL THEN 'ok' ELSE 'bad' END AS ship_by_status
FROM ({{staged_rule_check}})
