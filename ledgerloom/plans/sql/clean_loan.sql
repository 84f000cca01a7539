-- Loans cleaned.
WITH loan AS (
  SELECT loan_id, account_id, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS amount, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(duration, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS duration,
    coalesce(TRY_CAST(regexp_replace(regexp_replace(payments, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS payments, regexp_replace(regexp_replace(status, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS status
  FROM raw_loan
)
SELECT * FROM loan
