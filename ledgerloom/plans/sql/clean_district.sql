-- Districts cleaned; unknown measures load as 0.
WITH district AS (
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
SELECT * FROM district
