, hc17 AS (SELECT DISTINCT d.country_name FROM hc h JOIN dim d USING (country_id) WHERE h.year = 2017),
pf17 AS (SELECT DISTINCT d.country_name FROM pf p JOIN dim d USING (country_id) WHERE p.year = 2017),
gdp16 AS (SELECT DISTINCT d.country_name FROM gdp g JOIN dim d USING (country_id) WHERE g.year = 2016),
flags AS (
  SELECT a.origin_country, count(*) AS arrivals FROM arrivals a GROUP BY 1
)
SELECT f.origin_country, f.arrivals,
       f.origin_country IN (SELECT country_name FROM hc17) AS has_human_capital,
       f.origin_country IN (SELECT country_name FROM pf17) AS has_press_freedom,
       f.origin_country IN (SELECT country_name FROM gdp16) AS has_gdp
FROM flags f
WHERE NOT (f.origin_country IN (SELECT country_name FROM hc17) AND f.origin_country IN (SELECT country_name FROM pf17)
           AND f.origin_country IN (SELECT country_name FROM gdp16))
