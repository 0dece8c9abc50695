SELECT state, sum(average_household_size::DOUBLE * total_population) / nullif(sum(total_population::DOUBLE), 0) AS mean_household_size
FROM (SELECT DISTINCT state, city, average_household_size, total_population FROM cities
      WHERE average_household_size IS NOT NULL AND total_population IS NOT NULL) GROUP BY state
