-- Dispositions with the type unquoted.
WITH disp AS (
  SELECT disp_id, client_id, account_id, regexp_replace(regexp_replace(type, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS type FROM raw_disp
)
SELECT * FROM disp
