SELECT DISTINCT state, city, foreign_born_population, total_population, foreign_born_population::DOUBLE / nullif(total_population, 0) AS foreign_born_density
FROM cities WHERE foreign_born_population IS NOT NULL AND total_population > 500000
ORDER BY foreign_born_density DESC, state, city LIMIT 10
