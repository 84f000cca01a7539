-- Per account: standing orders by purpose.
WITH bank_order AS (
  SELECT order_id, account_id, bank_to, account_to, amount, CASE WHEN strlen(ks) = 1 THEN NULL ELSE ks END AS k_symbol
  FROM (SELECT order_id, account_id, regexp_replace(regexp_replace(bank_to, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS bank_to, CAST(TRY_CAST(regexp_replace(regexp_replace(account_to, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(20,0)) AS VARCHAR) AS account_to,
               coalesce(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS amount, replace(replace(replace(replace(trim(regexp_replace(regexp_replace(k_symbol, '\r+$', ''), '^"([\s\S]*)"$', '\1')), 'SIPO', 'household'), 'UVER', 'loan'), 'POJISTNE', 'insurance'), 'LEASING', 'leasing') AS ks
        FROM raw_payment_order) o
),
o AS (
  SELECT * FROM bank_order QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id) = 1
)
SELECT account_id, count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'household'), 0) AS DECIMAL(22,2)) AS household_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'loan'), 0) AS DECIMAL(22,2)) AS loan_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'insurance'), 0) AS DECIMAL(22,2)) AS insurance_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'leasing'), 0) AS DECIMAL(22,2)) AS leasing_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE k_symbol IS NULL OR k_symbol NOT IN ('household', 'loan', 'insurance', 'leasing')), 0) AS DECIMAL(22,2)) AS other_amount
  FROM o GROUP BY account_id
