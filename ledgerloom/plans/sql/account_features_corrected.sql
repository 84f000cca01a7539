-- Per loan: distinct known holders and days since account opening.
WITH client AS (
  SELECT client_id,
    CASE WHEN m > 12 THEN 'f' ELSE 'm' END AS gender,
    CASE WHEN regexp_full_match(yy, '[0-9]{2}') AND regexp_full_match(mm, '[0-9]+') AND regexp_full_match(dd, '[0-9]+')
         THEN CAST(try_strptime('19' || yy || '-' || CAST(CASE WHEN m > 12 THEN m - 50 ELSE m END AS VARCHAR) || '-' || dd, '%Y-%m-%d') AS DATE) END AS birth_date,
    district_id
  FROM (SELECT client_id, district_id, substr(bn, 1, 2) AS yy, substr(bn, 3, 2) AS mm, substr(bn, 5, 2) AS dd,
               TRY_CAST(substr(bn, 3, 2) AS INTEGER) AS m
        FROM (SELECT client_id, district_id, regexp_replace(regexp_replace(birth_number, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS bn FROM raw_client) b) p
),
disp AS (
  SELECT disp_id, client_id, account_id, regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS type FROM raw_disp
),
loan AS (
  SELECT loan_id, account_id, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS amount, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(duration, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS duration,
    coalesce(TRY_CAST(regexp_replace(regexp_replace(payments, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS payments, regexp_replace(regexp_replace(status, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS status
  FROM raw_loan
),
account AS (
  SELECT account_id, district_id,
    CASE upper(trim(regexp_replace(regexp_replace(frequency, '\r+$', ''), '^"([\s\S]*)"$', '\1'))) WHEN 'POPLATEK MESICNE' THEN 'monthly' WHEN 'POPLATEK TYDNE' THEN 'monthly' ELSE 'aftertrx' END AS frequency,
    (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date
  FROM raw_account
),
act_f AS (
  SELECT l.loan_id, count(DISTINCT c.client_id) AS acholders, datediff('day', a.date, l.date)::INTEGER AS yearswbank
  FROM loan l
  JOIN account a ON l.account_id = a.account_id
  JOIN disp d ON a.account_id = d.account_id
  JOIN client c ON d.client_id = c.client_id
  GROUP BY l.loan_id, a.date, l.date
)
SELECT * FROM act_f
