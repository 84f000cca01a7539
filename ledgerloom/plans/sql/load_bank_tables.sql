-- The published clean tables with their row counts.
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
disp AS (
  SELECT disp_id, client_id, account_id, regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS type FROM raw_disp
),
client AS (
  SELECT client_id,
    CASE WHEN m > 12 THEN 'f' ELSE 'm' END AS gender,
    CASE WHEN regexp_full_match(yy, '[0-9]{2}') AND regexp_full_match(mm, '[0-9]+') AND regexp_full_match(dd, '[0-9]+')
         THEN CAST(try_strptime('19' || yy || '-' || CAST(CASE WHEN m > 12 THEN m - 50 ELSE m END AS VARCHAR) || '-' || dd, '%Y-%m-%d') AS DATE) END AS birth_date,
    district_id
  FROM (SELECT client_id, district_id, substr(bn, 1, 2) AS yy, substr(bn, 3, 2) AS mm, substr(bn, 5, 2) AS dd,
               TRY_CAST(substr(bn, 3, 2) AS INTEGER) AS m
        FROM (SELECT client_id, district_id, regexp_replace(regexp_replace(birth_number, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS bn FROM raw_client) b) p
),
card AS (
  SELECT card_id, disp_id, regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS type, (CASE WHEN regexp_full_match(substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), 1, 2) < '70' THEN '20' ELSE '19' END) || substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), '%Y%m%d') AS DATE) END) AS issued FROM raw_card
),
bank_order AS (
  SELECT order_id, account_id, bank_to, account_to, amount, CASE WHEN strlen(ks) = 1 THEN NULL ELSE ks END AS k_symbol
  FROM (SELECT order_id, account_id, regexp_replace(regexp_replace(bank_to, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS bank_to, CAST(TRY_CAST(regexp_replace(regexp_replace(account_to, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(20,0)) AS VARCHAR) AS account_to,
               coalesce(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS amount, replace(replace(replace(replace(trim(regexp_replace(regexp_replace(k_symbol, '\r+$', ''), '^"([\s\S]*)"$', '\1')), 'SIPO', 'household'), 'UVER', 'loan'), 'POJISTNE', 'insurance'), 'LEASING', 'leasing') AS ks
        FROM raw_payment_order) o
),
account AS (
  SELECT account_id, district_id,
    CASE upper(trim(regexp_replace(regexp_replace(frequency, '\r+$', ''), '^"([\s\S]*)"$', '\1'))) WHEN 'POPLATEK MESICNE' THEN 'monthly' WHEN 'POPLATEK TYDNE' THEN 'monthly' ELSE 'aftertrx' END AS frequency,
    (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date
  FROM raw_account
),
district AS (
  SELECT district_id,
    regexp_replace(regexp_replace(a2, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS a2,
    regexp_replace(regexp_replace(a3, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS a3,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a4, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a4,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a5, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a5,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a6, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a6,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a7, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a7,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a8, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a8,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a9, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a9,
    coalesce(TRY_CAST(regexp_replace(regexp_replace(a10, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS a10,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a11, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a11,
    coalesce(TRY_CAST(regexp_replace(regexp_replace(a12, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS a12,
    coalesce(TRY_CAST(regexp_replace(regexp_replace(a13, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS a13,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a14, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a14,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a15, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a15,
    coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a16, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS a16
  FROM raw_district
)
SELECT 'account' AS table_name, count(*) AS rows FROM account
UNION ALL
SELECT 'client' AS table_name, count(*) AS rows FROM client
UNION ALL
SELECT 'disp' AS table_name, count(*) AS rows FROM disp
UNION ALL
SELECT 'card' AS table_name, count(*) AS rows FROM card
UNION ALL
SELECT 'bank_order' AS table_name, count(*) AS rows FROM bank_order
UNION ALL
SELECT 'loan' AS table_name, count(*) AS rows FROM loan
UNION ALL
SELECT 'trans' AS table_name, count(*) AS rows FROM trans
UNION ALL
SELECT 'district' AS table_name, count(*) AS rows FROM district
