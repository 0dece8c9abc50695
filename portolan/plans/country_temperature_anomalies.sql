, y AS (SELECT country_name, year, avg(avg_temperature::DOUBLE) AS yearly_mean FROM readings GROUP BY 1, 2),
b AS (SELECT country_name, avg(avg_temperature::DOUBLE) AS baseline FROM readings WHERE year BETWEEN 1951 AND 1980 GROUP BY 1)
SELECT y.country_name, y.year, y.yearly_mean, b.baseline, y.yearly_mean - b.baseline AS anomaly FROM y JOIN b USING (country_name)
