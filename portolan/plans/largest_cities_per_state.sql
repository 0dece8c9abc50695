SELECT state, CAST(rank AS INTEGER) AS rank, city, total_population FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_population DESC, city) AS rank
  FROM (SELECT state, city, max(total_population) AS total_population FROM cities
        WHERE total_population IS NOT NULL GROUP BY state, city)
) WHERE rank <= 3
