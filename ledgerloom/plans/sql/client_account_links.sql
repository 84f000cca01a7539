-- Per client: accounts owned, used and in all.
WITH disp AS (
  SELECT disp_id, client_id, account_id, regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS type FROM raw_disp
)
SELECT client_id, count(DISTINCT account_id) FILTER (WHERE upper(trim(type)) LIKE 'OWNER%') AS owned, count(DISTINCT account_id) FILTER (WHERE NOT (upper(trim(type)) LIKE 'OWNER%')) AS used, count(DISTINCT account_id) AS accounts FROM disp GROUP BY client_id
