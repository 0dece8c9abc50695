SELECT state, city, race, count, count::DOUBLE / nullif(total_population, 0) AS share
FROM (SELECT DISTINCT * FROM cities) WHERE count IS NOT NULL AND total_population IS NOT NULL
