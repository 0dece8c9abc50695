, y AS (SELECT country_name, year, avg(avg_temperature::DOUBLE) AS yearly_mean FROM readings WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT country_name, year, yearly_mean FROM (
  SELECT *, max(yearly_mean) OVER (PARTITION BY country_name ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM y
) WHERE best IS NULL OR yearly_mean > best
