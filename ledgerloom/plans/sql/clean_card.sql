-- Cards with the type unquoted and the issue date parsed.
WITH card AS (
  SELECT card_id, disp_id, regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS type, (CASE WHEN regexp_full_match(substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), '[0-9]{6}') THEN CAST(try_strptime((CASE WHEN substr(substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), 1, 2) < '70' THEN '20' ELSE '19' END) || substr(regexp_replace(regexp_replace(issued, '\r+$', ''), '^"([\s\S]*)"$', '\1'), 1, 6), '%Y%m%d') AS DATE) END) AS issued FROM raw_card
)
SELECT * FROM card
