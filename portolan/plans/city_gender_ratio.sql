SELECT state, city, male_population, female_population,
       male_population * 100.0 / nullif(female_population, 0) AS males_per_100_females
FROM (SELECT DISTINCT state, city, male_population, female_population FROM cities
      WHERE male_population IS NOT NULL AND female_population IS NOT NULL)
