, r AS (SELECT d.country_name, g.year, min(g.gdp_per_capita_rank) AS rank FROM gdp g JOIN dim d USING (country_id) GROUP BY 1, 2)
SELECT country_name, count(*) AS years, min(rank) AS best_rank, max(rank) AS worst_rank, stddev_samp(rank) AS rank_stddev FROM r GROUP BY 1
