SELECT state, count(DISTINCT city) AS cities, CAST(sum(total_population) AS BIGINT) AS population
FROM (SELECT DISTINCT state, city, total_population FROM cities WHERE total_population IS NOT NULL) GROUP BY state
