-- Accounts cleaned; the weekly statement code decodes as monthly.
WITH account AS (
  SELECT account_id, district_id,
    CASE upper(trim(regexp_replace(regexp_replace(frequency, '\r+$', ''), '^"([\s\S]*)"$', '\1'))) WHEN 'POPLATEK MESICNE' THEN 'monthly' WHEN 'POPLATEK TYDNE' THEN 'monthly' ELSE 'aftertrx' END AS frequency,
    (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date
  FROM raw_account
)
SELECT * FROM account
