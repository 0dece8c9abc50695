, s AS (
  SELECT country_id, gdp_per_capita::DOUBLE AS g, NULL::DOUBLE AS h, NULL::DOUBLE AS p FROM gdp WHERE year = 2017
  UNION ALL SELECT country_id, NULL, human_capital_index::DOUBLE, NULL FROM hc WHERE year = 2017
  UNION ALL SELECT country_id, NULL, NULL, press_freedom_index::DOUBLE FROM pf WHERE year = 2017
)
SELECT d.country_name, max(g) AS gdp_per_capita, max(h) AS human_capital_index, max(p) AS press_freedom_index
FROM s JOIN dim d USING (country_id) GROUP BY d.country_name
