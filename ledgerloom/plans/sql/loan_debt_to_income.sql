-- Per loan: average monthly credits and debits before the loan, and the instalment's share of credits.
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
  FROM (SELECT DISTINCT * FROM raw_trans)
),
loan AS (
  SELECT loan_id, account_id, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS amount, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(duration, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS duration,
    coalesce(TRY_CAST(regexp_replace(regexp_replace(payments, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS payments, regexp_replace(regexp_replace(status, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS status
  FROM raw_loan
),
trxb4loan AS (
  SELECT t.trans_id, t.account_id, t.date, t.type, t.operation, t.amount, t.balance, t.k_symbol, t.bank,
    l.loan_id, l.date AS ldate, CAST(CAST((CASE WHEN (12) <> 0 THEN sign((l.duration * 10000)::HUGEINT) * sign((12)::HUGEINT) * ((2 * abs((l.duration * 10000)::HUGEINT) + abs((12)::HUGEINT)) // (2 * abs((12)::HUGEINT))) END) AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(14,4)) AS dur, l.payments,
    CASE WHEN upper(trim(l.status)) IN ('A', 'C') THEN 0 ELSE 1 END AS status,
    CASE WHEN t.balance < 0 THEN 1 ELSE 0 END AS negbalflag
  FROM trans t JOIN loan l ON t.account_id = l.account_id AND t.date < l.date
)
SELECT loan_id, count(*) AS months,
    CAST(CAST((CASE WHEN (count(*)) <> 0 THEN sign((sum(cin) * 100)::HUGEINT) * sign((count(*))::HUGEINT) * ((2 * abs((sum(cin) * 100)::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(22,2)) AS avg_monthly_credit,
    CAST(CAST((CASE WHEN (count(*)) <> 0 THEN sign((sum(cout) * 100)::HUGEINT) * sign((count(*))::HUGEINT) * ((2 * abs((sum(cout) * 100)::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(22,2)) AS avg_monthly_debit,
    max(pmt) AS payments,
    CAST(CAST((CASE WHEN (sum(cin)) <> 0 THEN sign((CAST(max(pmt) * 100 AS HUGEINT) * count(*) * 100)::HUGEINT) * sign((sum(cin))::HUGEINT) * ((2 * abs((CAST(max(pmt) * 100 AS HUGEINT) * count(*) * 100)::HUGEINT) + abs((sum(cin))::HUGEINT)) // (2 * abs((sum(cin))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(14,4)) AS dti
  FROM (SELECT loan_id, year(date), month(date),
               sum(CASE WHEN type = 'deposit' THEN amount ELSE 0 END) AS cin,
               sum(CASE WHEN type = 'deposit' THEN 0 ELSE amount END) AS cout,
               max(payments) AS pmt
        FROM trxb4loan GROUP BY ALL) m
  GROUP BY loan_id
