-- Per account and month: transactions, credits, debits, balance range.
WITH trans AS (
  SELECT trans_id, account_id, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date,
    CASE upper(trim(regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1'))) WHEN 'PRIJEM' THEN 'deposit' WHEN 'VYBER' THEN 'cashwithdrawal' ELSE 'withdrawal' END AS type,
    CASE upper(trim(regexp_replace(regexp_replace(operation, '\r+$', ''), '^"([\s\S]*)"$', '\1'))) WHEN 'VKLAD' THEN 'cashdeposit' WHEN 'PREVOD Z UCTU' THEN 'transferin' WHEN 'VYBER' THEN 'cashwithdrawal'
         WHEN 'VYBER KARTOU' THEN 'ccwithdrawal' WHEN 'PREVOD NA UCET' THEN 'transferout' END AS operation,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS amount, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(balance, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS balance,
    CASE upper(trim(regexp_replace(regexp_replace(k_symbol, '\r+$', ''), '^"([\s\S]*)"$', '\1'))) WHEN 'DUCHOD' THEN 'pension' WHEN 'UVER' THEN 'loanpmt' WHEN 'SIPO' THEN 'household' WHEN 'UROK' THEN 'interest'
         WHEN 'SANKC. UROK' THEN 'sanctionint' WHEN 'POJISTNE' THEN 'insurance' WHEN 'SLUZBY' THEN 'pmtforstt' END AS k_symbol,
    CASE WHEN length(regexp_replace(regexp_replace(bank, '\r+$', ''), '^"([\s\S]*)"$', '\1')) > 0 THEN regexp_replace(regexp_replace(bank, '\r+$', ''), '^"([\s\S]*)"$', '\1') END AS bank,
    CASE WHEN length(regexp_replace(regexp_replace(account, '\r+$', ''), '^"([\s\S]*)"$', '\1')) > 0 THEN CAST(TRY_CAST(regexp_replace(regexp_replace(account, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(20,0)) AS VARCHAR) END AS account
  FROM raw_trans
),
dedup AS (
  SELECT * FROM trans QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY trans_id) = 1
)
SELECT account_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS n_trans,
    CAST(coalesce(sum(amount) FILTER (WHERE type = 'deposit'), 0) AS BIGINT) AS credit_total,
    CAST(coalesce(sum(amount) FILTER (WHERE type <> 'deposit'), 0) AS BIGINT) AS debit_total,
    min(balance) AS min_balance, max(balance) AS max_balance
  FROM dedup WHERE account_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
