SELECT DISTINCT state, city, veteran_population, total_population, veteran_population::DOUBLE / nullif(total_population, 0) AS veteran_density
FROM cities WHERE veteran_population IS NOT NULL AND total_population > 500000
ORDER BY veteran_density DESC, state, city LIMIT 10
