, flagged AS (
  SELECT s.cicid, s.i94yr, d.country_id IS NOT NULL AS known, s.*
  FROM (SELECT *, replace(trim(replace(upper(i94res), 'İ', 'I'), ' '), '"', '') AS res FROM staged) s
  LEFT JOIN alias al ON al.variant = s.res
  LEFT JOIN dim d ON d.country_name = coalesce(al.canonical, s.res)
),
per_reason AS (
  SELECT cicid, i94yr, CASE WHEN NOT known THEN 'country' WHEN i94yr IS DISTINCT FROM 2016 THEN 'year' ELSE 'duplicate' END AS reason
  FROM flagged
),
dups AS (
  SELECT immigration_id AS cicid, 2016 AS i94yr, 'duplicate' AS reason, count(*) - 1 AS n FROM fact_rows GROUP BY 1
)
SELECT cicid, i94yr, reason FROM per_reason WHERE reason <> 'duplicate'
UNION ALL
SELECT cicid, CAST(i94yr AS INTEGER), reason FROM dups, range(n) WHERE n > 0
