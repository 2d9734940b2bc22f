-- Customers whose address contains an e-mail-like part.
SELECT cust_key, e_mail_address FROM accounts
WHERE regexp_matches(e_mail_address, '[A-Za-z0-9._%-]+@[A-Za-z0-9._%-]+\.[A-Za-z]{2,4}')
