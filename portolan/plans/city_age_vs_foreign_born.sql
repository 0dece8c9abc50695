, c AS (SELECT DISTINCT state, city, median_age, foreign_born_population AS f, total_population AS t FROM cities
  WHERE total_population > 500000 AND median_age IS NOT NULL AND foreign_born_population IS NOT NULL)
SELECT count(*) AS cities, CASE WHEN count(DISTINCT median_age) > 1 AND count(DISTINCT f::DOUBLE / t) > 1 THEN corr(median_age, f::DOUBLE / t) END AS correlation FROM c
