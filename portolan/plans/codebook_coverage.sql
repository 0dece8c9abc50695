, raw_codes AS (
  SELECT 'i94cit' AS code_set, CAST(TRY_CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) AS code FROM arrival_records
  UNION ALL SELECT 'i94res', CAST(TRY_CAST(trunc(i94res) AS BIGINT) AS VARCHAR) FROM arrival_records
  UNION ALL SELECT 'i94port', i94port FROM arrival_records
  UNION ALL SELECT 'i94mode', CAST(TRY_CAST(trunc(i94mode) AS BIGINT) AS VARCHAR) FROM arrival_records
  UNION ALL SELECT 'i94addr', i94addr FROM arrival_records
  UNION ALL SELECT 'i94visa', CAST(TRY_CAST(trunc(i94visa) AS BIGINT) AS VARCHAR) FROM arrival_records
)
SELECT r.code_set, r.code, count(*) AS rows FROM raw_codes r
WHERE NOT EXISTS (SELECT 1 FROM codebook c WHERE c.code_set = r.code_set AND c.code = r.code)
GROUP BY 1, 2
