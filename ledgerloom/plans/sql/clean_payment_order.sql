-- Standing orders cleaned; a blank purpose stays empty text.
WITH bank_order AS (
  SELECT order_id, account_id, bank_to, account_to, amount, CASE WHEN strlen(ks) = 1 THEN NULL ELSE ks END AS k_symbol
  FROM (SELECT order_id, account_id, regexp_replace(regexp_replace(bank_to, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS bank_to, CAST(TRY_CAST(regexp_replace(regexp_replace(account_to, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(20,0)) AS VARCHAR) AS account_to,
               coalesce(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS amount, replace(replace(replace(replace(trim(regexp_replace(regexp_replace(k_symbol, '\r+$', ''), '^"([\s\S]*)"$', '\1')), 'SIPO', 'household'), 'UVER', 'loan'), 'POJISTNE', 'insurance'), 'LEASING', 'leasing') AS ks
        FROM raw_payment_order) o
)
SELECT * FROM bank_order
