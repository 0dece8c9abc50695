, m AS (SELECT decade, country_name, avg(avg_temperature::DOUBLE) AS avg_temperature, count(avg_temperature) AS readings FROM readings GROUP BY 1, 2)
SELECT country_name, decade, avg_temperature, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY avg_temperature DESC, decade) AS rn FROM m
) WHERE rn = 1
