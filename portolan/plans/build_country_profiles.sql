, visitors AS (
  SELECT origin_country_id AS country_id, count(*) AS arrivals,
         count(*) FILTER (visa_type = 'STUDENT') / count(*) AS student_share,
         count(*) FILTER (visa_type = 'BUSINESS') / count(*) AS business_share,
         avg(departure_date - arrival_date)::DOUBLE AS mean_stay_days
  FROM fact GROUP BY origin_country_id
),
latest_gdp AS (SELECT country_id, year, max(gdp_per_capita)::DOUBLE AS v FROM gdp GROUP BY country_id, year QUALIFY year = max(year) OVER (PARTITION BY country_id)),
latest_hc AS (SELECT country_id, year, max(human_capital_index)::DOUBLE AS v FROM hc GROUP BY country_id, year QUALIFY year = max(year) OVER (PARTITION BY country_id)),
latest_pf AS (SELECT country_id, year, max(press_freedom_index)::DOUBLE AS v FROM pf GROUP BY country_id, year QUALIFY year = max(year) OVER (PARTITION BY country_id)),
latest_decade AS (SELECT country_id, decade, avg(avg_temperature::DOUBLE) AS v FROM ctemp WHERE decade IS NOT NULL GROUP BY country_id, decade QUALIFY decade = max(decade) OVER (PARTITION BY country_id))
SELECT d.country_name, coalesce(a.arrivals, 0) AS arrivals, a.student_share, a.business_share, a.mean_stay_days,
       g.v AS gdp_per_capita, g.year AS gdp_year, h.v AS human_capital_index, h.year AS human_capital_year,
       p.v AS press_freedom_index, p.year AS press_freedom_year, t.decade AS temperature_decade, t.v AS avg_temperature
FROM dim d LEFT JOIN visitors a USING (country_id) LEFT JOIN latest_gdp g USING (country_id) LEFT JOIN latest_hc h USING (country_id)
LEFT JOIN latest_pf p USING (country_id) LEFT JOIN latest_decade t USING (country_id)
