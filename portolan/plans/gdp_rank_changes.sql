, r AS (SELECT d.country_name, g.year, min(g.gdp_per_capita_rank) AS rank FROM gdp g JOIN dim d USING (country_id) GROUP BY 1, 2)
SELECT a.country_name, a.year, a.rank, b.rank AS previous_rank, b.rank - a.rank AS change
FROM r a JOIN r b ON b.country_name = a.country_name AND b.year = a.year - 1
