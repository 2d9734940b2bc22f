-- Customers whose address contains no e-mail-like part (case-insensitive, unanchored).
SELECT DISTINCT 'accounts' AS table_name, 'email' AS rule, CAST(cust_key AS BIGINT) AS row_key
FROM accounts
WHERE e_mail_address IS NULL
   OR NOT regexp_matches(e_mail_address, '[A-Za-z0-9._%-]+@[A-Za-z0-9._%-]+\.[A-Za-z]{2,4}')
