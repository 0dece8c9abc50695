, per_state AS (SELECT residence_city AS state, count(*) AS arrivals FROM arrivals GROUP BY 1),
pop AS (SELECT state, CAST(sum(total_population) AS BIGINT) AS city_population
        FROM (SELECT DISTINCT state, city, total_population FROM cities WHERE total_population IS NOT NULL) GROUP BY state)
SELECT p.state, p.arrivals, q.city_population, p.arrivals * 100000.0 / nullif(q.city_population, 0) AS per_100k
FROM per_state p JOIN pop q ON q.state = p.state
