, y AS (SELECT year, avg(land_avg_temperature::DOUBLE) AS yearly_mean FROM gtemp
       WHERE year IS NOT NULL AND land_avg_temperature IS NOT NULL GROUP BY year)
SELECT a.year, a.yearly_mean, avg(b.yearly_mean) AS avg_10y
FROM y a JOIN y b ON b.year BETWEEN a.year - 9 AND a.year GROUP BY a.year, a.yearly_mean
