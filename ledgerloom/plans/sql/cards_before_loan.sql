-- Cards issued strictly before each loan to any known holder of its account.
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
card AS (
  SELECT card_id, disp_id, regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS type, (CASE WHEN regexp_full_match(substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), 1, 2) < '70' THEN '20' ELSE '19' END) || substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), '%Y%m%d') AS DATE) END) AS issued FROM raw_card
),
loan AS (
  SELECT loan_id, account_id, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 2) < '70' THEN '20' ELSE '19' END) || regexp_replace(regexp_replace(date, '\r+$', ''), '^"([\s\S]*)"$', '\1'), '%Y%m%d') AS DATE) END) AS date, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(amount, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS amount, coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(duration, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER), 0) AS duration,
    coalesce(TRY_CAST(regexp_replace(regexp_replace(payments, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)), 0) AS payments, regexp_replace(regexp_replace(status, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS status
  FROM raw_loan
),
holders AS (
  SELECT d.* FROM disp d WHERE d.client_id IN (SELECT client_id FROM client)
),
client_cc AS (
  SELECT c.card_id, l.loan_id, h.account_id
  FROM card c JOIN holders h ON c.disp_id = h.disp_id JOIN loan l ON h.account_id = l.account_id
  WHERE c.issued < l.date
)
SELECT * FROM client_cc
