SELECT g.year, g.gdp_per_capita_rank AS rank, d.country_name, g.gdp_per_capita
FROM gdp g JOIN dim d USING (country_id) WHERE g.gdp_per_capita_rank BETWEEN 1 AND 10
