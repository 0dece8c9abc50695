SELECT state,
       sum(median_age::DOUBLE * total_population) FILTER (WHERE total_population IS NOT NULL)
       / nullif(sum(total_population::DOUBLE) FILTER (WHERE total_population IS NOT NULL), 0) AS average_age
FROM (SELECT DISTINCT state, city, median_age, total_population FROM cities WHERE median_age IS NOT NULL)
GROUP BY state ORDER BY average_age ASC NULLS FIRST, state LIMIT 10
