, mix AS (
  SELECT origin_country, visa_type, count(*) AS count FROM arrivals GROUP BY 1, 2
),
mixt AS (SELECT *, CAST(sum(count) OVER (PARTITION BY origin_country) AS BIGINT) AS total_count FROM mix),
hc17 AS (SELECT d.country_name, h.human_capital_rank FROM hc h JOIN dim d USING (country_id) WHERE h.year = 2017),
pf17 AS (SELECT d.country_name, p.press_freedom_rank FROM pf p JOIN dim d USING (country_id) WHERE p.year = 2017),
gdp16 AS (SELECT d.country_name, g.gdp_per_capita_rank FROM gdp g JOIN dim d USING (country_id) WHERE g.year = 2016),
visa_mix AS (
  SELECT m.origin_country, m.visa_type, m.count, m.total_count, m.count::DOUBLE / m.total_count AS visa_type_weight,
         h.human_capital_rank, p.press_freedom_rank, g.gdp_per_capita_rank
  FROM mixt m
  JOIN hc17 h ON h.country_name = m.origin_country
  JOIN pf17 p ON p.country_name = m.origin_country
  JOIN gdp16 g ON g.country_name = m.origin_country
  WHERE m.total_count > 10000
)
SELECT count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(visa_type_weight) > 0 AND var_pop(press_freedom_rank) > 0
       THEN corr(visa_type_weight, press_freedom_rank) END AS correlation,
  CASE WHEN count(*) >= 2 AND var_pop(visa_type_weight) > 0 AND var_pop(gdp_per_capita_rank) > 0
       THEN corr(visa_type_weight, gdp_per_capita_rank) END AS gdp_correlation
FROM visa_mix WHERE visa_type = 'STUDENT'
