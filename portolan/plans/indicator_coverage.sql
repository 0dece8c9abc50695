, s AS (
  SELECT 'gdp_per_capita' AS indicator, country_id, year FROM gdp
  UNION ALL SELECT 'human_capital_index', country_id, year FROM hc
  UNION ALL SELECT 'press_freedom_index', country_id, year FROM pf
)
SELECT indicator, d.country_name, count(DISTINCT year) AS years, min(year) AS first_year, max(year) AS last_year
FROM s JOIN dim d USING (country_id) GROUP BY 1, 2
