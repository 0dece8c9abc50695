, y AS (SELECT country_name, year, avg(avg_temperature::DOUBLE) AS yearly_mean FROM readings WHERE year >= 1900 GROUP BY 1, 2)
SELECT country_name, count(*) AS years, regr_slope(yearly_mean, year::DOUBLE) * 10 AS slope_per_decade
FROM y GROUP BY country_name HAVING count(*) >= 2
