-- Per loan, the debt-service ratio of loans granted earlier in its district.
WITH loan AS (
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
SELECT l.loan_id, a.district_id, count(p.loan_id) AS prior_loans,
    CASE WHEN count(p.loan_id) > 0 THEN CAST(CAST((CASE WHEN (count(p.loan_id) * max(d.a11)) <> 0 THEN sign((sum(CAST(p.payments * 100 AS HUGEINT)))::HUGEINT) * sign((count(p.loan_id) * max(d.a11))::HUGEINT) * ((2 * abs((sum(CAST(p.payments * 100 AS HUGEINT)))::HUGEINT) + abs((count(p.loan_id) * max(d.a11))::HUGEINT)) // (2 * abs((count(p.loan_id) * max(d.a11))::HUGEINT))) END) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(14,2)) END AS gds_pit
  FROM loan l
  JOIN account a ON l.account_id = a.account_id
  JOIN district d ON a.district_id = d.district_id
  LEFT JOIN (SELECT l2.loan_id, l2.date, l2.payments, a2.district_id FROM loan l2 JOIN account a2 ON l2.account_id = a2.account_id) p
    ON p.district_id = a.district_id AND p.date < l.date AND p.loan_id <> l.loan_id
  WHERE l.date IS NOT NULL
  GROUP BY l.loan_id, a.district_id
