, v AS (SELECT d.country_name, g.year, max(g.gdp_per_capita::DOUBLE) AS v FROM gdp g JOIN dim d USING (country_id) GROUP BY 1, 2)
SELECT a.country_name, a.year, a.v / nullif(b.v, 0) - 1 AS growth
FROM v a JOIN v b ON b.country_name = a.country_name AND b.year = a.year - 1
