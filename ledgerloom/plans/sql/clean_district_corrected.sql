-- Districts cleaned; unknown measures stay NULL.
WITH district AS (
  SELECT district_id,
    regexp_replace(regexp_replace(a2, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS a2,
    regexp_replace(regexp_replace(a3, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS a3,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a4, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a4,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a5, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a5,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a6, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a6,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a7, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a7,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a8, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a8,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a9, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a9,
    TRY_CAST(regexp_replace(regexp_replace(a10, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)) AS a10,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a11, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a11,
    TRY_CAST(regexp_replace(regexp_replace(a12, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)) AS a12,
    TRY_CAST(regexp_replace(regexp_replace(a13, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(12,2)) AS a13,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a14, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a14,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a15, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a15,
    TRY_CAST(round(TRY_CAST(regexp_replace(regexp_replace(a16, '\r+$', ''), '^"([\s\S]*)"$', '\1') AS DECIMAL(38,10))) AS INTEGER) AS a16
  FROM raw_district
)
SELECT * FROM district
