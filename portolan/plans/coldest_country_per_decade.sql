, m AS (SELECT decade, country_name, avg(avg_temperature::DOUBLE) AS avg_temperature FROM readings GROUP BY 1, 2)
SELECT decade, country_name, avg_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY avg_temperature, country_name) AS rn FROM m
) WHERE rn = 1
