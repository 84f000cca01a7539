-- Clients with gender and birth date from the birth number.
WITH client AS (
  SELECT client_id,
    CASE WHEN m > 12 THEN 'f' ELSE 'm' END AS gender,
    CASE WHEN regexp_full_match(yy, '[0-9]{2}') AND regexp_full_match(mm, '[0-9]+') AND regexp_full_match(dd, '[0-9]+')
         THEN CAST(try_strptime('19' || yy || '-' || CAST(CASE WHEN m > 12 THEN m - 50 ELSE m END AS VARCHAR) || '-' || dd, '%Y-%m-%d') AS DATE) END AS birth_date,
    district_id
  FROM (SELECT client_id, district_id, substr(bn, 1, 2) AS yy, substr(bn, 3, 2) AS mm, substr(bn, 5, 2) AS dd,
               TRY_CAST(substr(bn, 3, 2) AS INTEGER) AS m
        FROM (SELECT client_id, district_id, regexp_replace(regexp_replace(birth_number, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS bn FROM raw_client) b) p
)
SELECT * FROM client
