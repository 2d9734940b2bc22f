-- Distinct staged changes whose resolved dates are out of order.
SELECT change_id, contract_key, ship_by_key, promised_key FROM ({{staged_rule_check}})
WHERE contract_key IS NOT NULL AND ship_by_key IS NOT NULL AND promised_key IS NOT NULL
  AND NOT (contract_key < ship_by_key AND ship_by_key < promised_key)
