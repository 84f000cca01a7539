-- Per-loan pre-loan ledger features, reference definitions.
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
SELECT loan_id, status, dur, loanpmt, CAST(CAST(avgbal_i AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(14,4)) AS avgbal, minbal, maxbal,
    CAST(CAST((CASE WHEN (CAST(loanpmt * 100 AS HUGEINT)) <> 0 THEN sign((avgbal_i * 1000000)::HUGEINT) * sign((CAST(loanpmt * 100 AS HUGEINT))::HUGEINT) * ((2 * abs((avgbal_i * 1000000)::HUGEINT) + abs((CAST(loanpmt * 100 AS HUGEINT))::HUGEINT)) // (2 * abs((CAST(loanpmt * 100 AS HUGEINT))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.00000001 AS DECIMAL(20,8)) AS dcovratio,
    num_cashwd, avg_cashwd, num_cashdep, avg_cashdep, num_trin, avg_trin, num_trout, avg_trout, sact_int_count, negbalcount
  FROM (SELECT loan_id, status, CAST(max(dur) * 12 AS DECIMAL(14,4)) AS dur, max(payments) AS loanpmt,
      (CASE WHEN (count(balance)) <> 0 THEN sign((sum(balance) * 10000)::HUGEINT) * sign((count(balance))::HUGEINT) * ((2 * abs((sum(balance) * 10000)::HUGEINT) + abs((count(balance))::HUGEINT)) // (2 * abs((count(balance))::HUGEINT))) END) AS avgbal_i, min(balance) AS minbal, max(balance) AS maxbal,
      count(*) FILTER (WHERE lower(operation) LIKE 'cashwith%') AS num_cashwd,
      CAST(CAST((CASE WHEN (count(amount) FILTER (WHERE lower(operation) LIKE 'cashwith%')) <> 0 THEN sign((sum(amount) FILTER (WHERE lower(operation) LIKE 'cashwith%') * 10000)::HUGEINT) * sign((count(amount) FILTER (WHERE lower(operation) LIKE 'cashwith%'))::HUGEINT) * ((2 * abs((sum(amount) FILTER (WHERE lower(operation) LIKE 'cashwith%') * 10000)::HUGEINT) + abs((count(amount) FILTER (WHERE lower(operation) LIKE 'cashwith%'))::HUGEINT)) // (2 * abs((count(amount) FILTER (WHERE lower(operation) LIKE 'cashwith%'))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(14,4)) AS avg_cashwd,
      count(*) FILTER (WHERE lower(operation) LIKE 'cashdep%') AS num_cashdep,
      CAST(CAST((CASE WHEN (count(amount) FILTER (WHERE lower(operation) LIKE 'cashdep%')) <> 0 THEN sign((sum(amount) FILTER (WHERE lower(operation) LIKE 'cashdep%') * 10000)::HUGEINT) * sign((count(amount) FILTER (WHERE lower(operation) LIKE 'cashdep%'))::HUGEINT) * ((2 * abs((sum(amount) FILTER (WHERE lower(operation) LIKE 'cashdep%') * 10000)::HUGEINT) + abs((count(amount) FILTER (WHERE lower(operation) LIKE 'cashdep%'))::HUGEINT)) // (2 * abs((count(amount) FILTER (WHERE lower(operation) LIKE 'cashdep%'))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(14,4)) AS avg_cashdep,
      count(*) FILTER (WHERE lower(operation) LIKE 'transferi%') AS num_trin,
      CAST(CAST((CASE WHEN (count(amount) FILTER (WHERE lower(operation) LIKE 'transferi%')) <> 0 THEN sign((sum(amount) FILTER (WHERE lower(operation) LIKE 'transferi%') * 10000)::HUGEINT) * sign((count(amount) FILTER (WHERE lower(operation) LIKE 'transferi%'))::HUGEINT) * ((2 * abs((sum(amount) FILTER (WHERE lower(operation) LIKE 'transferi%') * 10000)::HUGEINT) + abs((count(amount) FILTER (WHERE lower(operation) LIKE 'transferi%'))::HUGEINT)) // (2 * abs((count(amount) FILTER (WHERE lower(operation) LIKE 'transferi%'))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(14,4)) AS avg_trin,
      count(*) FILTER (WHERE lower(operation) LIKE 'transferou%') AS num_trout,
      CAST(CAST((CASE WHEN (count(amount) FILTER (WHERE lower(operation) LIKE 'transferou%')) <> 0 THEN sign((sum(amount) FILTER (WHERE lower(operation) LIKE 'transferou%') * 10000)::HUGEINT) * sign((count(amount) FILTER (WHERE lower(operation) LIKE 'transferou%'))::HUGEINT) * ((2 * abs((sum(amount) FILTER (WHERE lower(operation) LIKE 'transferou%') * 10000)::HUGEINT) + abs((count(amount) FILTER (WHERE lower(operation) LIKE 'transferou%'))::HUGEINT)) // (2 * abs((count(amount) FILTER (WHERE lower(operation) LIKE 'transferou%'))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(14,4)) AS avg_trout,
      count(*) AS sact_int_count, max(negbalflag) AS negbalcount
    FROM trxb4loan GROUP BY loan_id, status) g
