-- The warehouse tables restated in DuckDB over the raw tables (views named after
-- them): code book and aliases, staged arrivals, the country dimension, the
-- arrivals fact with its origin name, the three indicator facts, both
-- temperature facts and the city fact.  Query statements append a final SELECT.
WITH
codebook AS (SELECT code_set, code, min(label) AS label FROM arrival_codes GROUP BY code_set, code),
alias AS (SELECT variant, min(canonical) AS canonical FROM country_aliases GROUP BY variant),
staged AS (
  SELECT CAST(a.cicid AS BIGINT) AS cicid, TRY_CAST(trunc(a.i94yr) AS INTEGER) AS i94yr, TRY_CAST(trunc(a.i94mon) AS INTEGER) AS i94mon,
         coalesce(k_i94cit.label, 'UNKNOWN') AS i94cit, coalesce(k_i94res.label, 'UNKNOWN') AS i94res,
         coalesce(k_i94port.label, 'UNKNOWN') AS i94port, TRY_CAST(trunc(a.arrdate) AS INTEGER) AS arrdate, TRY_CAST(trunc(a.depdate) AS INTEGER) AS depdate,
         coalesce(k_i94mode.label, 'UNKNOWN') AS i94mode, coalesce(k_i94addr.label, 'UNKNOWN') AS i94addr,
         coalesce(k_i94visa.label, 'UNKNOWN') AS i94visa, a.occup, TRY_CAST(trunc(a.biryear) AS INTEGER) AS biryear, a.gender
  FROM arrival_records a
  LEFT JOIN codebook k_i94cit ON k_i94cit.code_set = 'i94cit' AND k_i94cit.code = CAST(TRY_CAST(trunc(a.i94cit) AS BIGINT) AS VARCHAR)
  LEFT JOIN codebook k_i94res ON k_i94res.code_set = 'i94res' AND k_i94res.code = CAST(TRY_CAST(trunc(a.i94res) AS BIGINT) AS VARCHAR)
  LEFT JOIN codebook k_i94port ON k_i94port.code_set = 'i94port' AND k_i94port.code = a.i94port
  LEFT JOIN codebook k_i94mode ON k_i94mode.code_set = 'i94mode' AND k_i94mode.code = CAST(TRY_CAST(trunc(a.i94mode) AS BIGINT) AS VARCHAR)
  LEFT JOIN codebook k_i94addr ON k_i94addr.code_set = 'i94addr' AND k_i94addr.code = a.i94addr
  LEFT JOIN codebook k_i94visa ON k_i94visa.code_set = 'i94visa' AND k_i94visa.code = CAST(TRY_CAST(trunc(a.i94visa) AS BIGINT) AS VARCHAR)
),
name_sources AS (
  SELECT DISTINCT source, coalesce(al.canonical, c.n) AS country_name
  FROM (
    SELECT 'gdp' AS source, replace(trim(replace(upper(country_name), 'İ', 'I'), ' '), '"', '') AS n FROM gdp_panel
    UNION ALL SELECT 'human_capital', replace(trim(replace(upper(country_name), 'İ', 'I'), ' '), '"', '') FROM capital_panel
    UNION ALL SELECT 'press_freedom', replace(trim(replace(upper(country_name), 'İ', 'I'), ' '), '"', '') FROM press_panel
    UNION ALL SELECT 'temperature', replace(trim(replace(upper(Country), 'İ', 'I'), ' '), '"', '') FROM country_temperatures
    UNION ALL SELECT 'arrivals', replace(trim(replace(upper(i94res), 'İ', 'I'), ' '), '"', '') FROM staged
  ) c
  LEFT JOIN alias al ON al.variant = c.n
  WHERE coalesce(al.canonical, c.n) IS NOT NULL
),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY country_name) AS INTEGER) AS country_id, country_name
  FROM (SELECT DISTINCT country_name FROM name_sources)
),
fact_rows AS (
  SELECT s.cicid AS immigration_id, s.biryear AS birth_year, trim(replace(upper(s.gender), 'İ', 'I'), ' ') AS gender,
         d.country_id AS origin_country_id, CASE WHEN s.arrdate IS NULL OR s.arrdate = 0 THEN NULL ELSE DATE '1960-01-01' + s.arrdate END AS arrival_date,
         s.i94mode AS transportation_type, s.i94visa AS visa_type, s.i94cit AS origin_city,
         trim(replace(upper(s.i94port), 'İ', 'I'), ' ') AS destination_city, trim(replace(upper(s.i94addr), 'İ', 'I'), ' ') AS residence_city,
         trim(replace(upper(s.occup), 'İ', 'I'), ' ') AS job, CASE WHEN s.depdate IS NULL OR s.depdate = 0 THEN NULL ELSE DATE '1960-01-01' + s.depdate END AS departure_date
  FROM (SELECT *, replace(trim(replace(upper(i94res), 'İ', 'I'), ' '), '"', '') AS res FROM staged WHERE i94yr = 2016) s
  LEFT JOIN alias al ON al.variant = s.res
  JOIN dim d ON d.country_name = coalesce(al.canonical, s.res)
),
fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY immigration_id ORDER BY birth_year ASC NULLS LAST, gender ASC NULLS LAST, origin_country_id ASC NULLS LAST, arrival_date ASC NULLS LAST, transportation_type ASC NULLS LAST, visa_type ASC NULLS LAST, origin_city ASC NULLS LAST, destination_city ASC NULLS LAST, residence_city ASC NULLS LAST, job ASC NULLS LAST, departure_date ASC NULLS LAST) AS rn FROM fact_rows
  ) WHERE rn = 1
),
arrivals AS (
  SELECT f.*, d.country_name AS origin_country FROM fact f JOIN dim d ON d.country_id = f.origin_country_id
),
gdp_clean AS (
  SELECT DISTINCT coalesce(al.canonical, p.n) AS name, p.y1960, p.y1961, p.y1962, p.y1963, p.y1964, p.y1965, p.y1966, p.y1967, p.y1968, p.y1969, p.y1970, p.y1971, p.y1972, p.y1973, p.y1974, p.y1975, p.y1976, p.y1977, p.y1978, p.y1979, p.y1980, p.y1981, p.y1982, p.y1983, p.y1984, p.y1985, p.y1986, p.y1987, p.y1988, p.y1989, p.y1990, p.y1991, p.y1992, p.y1993, p.y1994, p.y1995, p.y1996, p.y1997, p.y1998, p.y1999, p.y2000, p.y2001, p.y2002, p.y2003, p.y2004, p.y2005, p.y2006, p.y2007, p.y2008, p.y2009, p.y2010, p.y2011, p.y2012, p.y2013, p.y2014, p.y2015, p.y2016, p.y2017, p.y2018, p.y2019, p.y2020
  FROM (SELECT replace(trim(replace(upper(country_name), 'İ', 'I'), ' '), '"', '') AS n, y1960, y1961, y1962, y1963, y1964, y1965, y1966, y1967, y1968, y1969, y1970, y1971, y1972, y1973, y1974, y1975, y1976, y1977, y1978, y1979, y1980, y1981, y1982, y1983, y1984, y1985, y1986, y1987, y1988, y1989, y1990, y1991, y1992, y1993, y1994, y1995, y1996, y1997, y1998, y1999, y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020 FROM gdp_panel ) p
  LEFT JOIN alias al ON al.variant = p.n
  WHERE coalesce(al.canonical, p.n) IS NOT NULL
),
gdp_long AS (
  SELECT d.country_id, CAST(substr(u.col, 2) AS INTEGER) AS year, TRY_CAST(CASE WHEN regexp_full_match(trim(u.cell, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(u.cell, ' ') END AS FLOAT) AS v
  FROM (UNPIVOT gdp_clean ON y1960, y1961, y1962, y1963, y1964, y1965, y1966, y1967, y1968, y1969, y1970, y1971, y1972, y1973, y1974, y1975, y1976, y1977, y1978, y1979, y1980, y1981, y1982, y1983, y1984, y1985, y1986, y1987, y1988, y1989, y1990, y1991, y1992, y1993, y1994, y1995, y1996, y1997, y1998, y1999, y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020 INTO NAME col VALUE cell) u
  JOIN dim d ON d.country_name = u.name
  WHERE TRY_CAST(CASE WHEN regexp_full_match(trim(u.cell, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(u.cell, ' ') END AS FLOAT) IS NOT NULL
),
gdp AS (
  SELECT country_id, year, v AS gdp_per_capita,
         CAST(row_number() OVER (PARTITION BY year ORDER BY v DESC, country_id ASC) AS INTEGER) AS gdp_per_capita_rank
  FROM gdp_long
),
hc_clean AS (
  SELECT DISTINCT coalesce(al.canonical, p.n) AS name, p.y2010, p.y2011, p.y2012, p.y2013, p.y2014, p.y2015, p.y2016, p.y2017, p.y2018, p.y2019, p.y2020
  FROM (SELECT replace(trim(replace(upper(country_name), 'İ', 'I'), ' '), '"', '') AS n, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020 FROM capital_panel ) p
  LEFT JOIN alias al ON al.variant = p.n
  WHERE coalesce(al.canonical, p.n) IS NOT NULL
),
hc_long AS (
  SELECT d.country_id, CAST(substr(u.col, 2) AS INTEGER) AS year, TRY_CAST(CASE WHEN regexp_full_match(trim(u.cell, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(u.cell, ' ') END AS FLOAT) AS v
  FROM (UNPIVOT hc_clean ON y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020 INTO NAME col VALUE cell) u
  JOIN dim d ON d.country_name = u.name
  WHERE TRY_CAST(CASE WHEN regexp_full_match(trim(u.cell, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(u.cell, ' ') END AS FLOAT) IS NOT NULL
),
hc AS (
  SELECT country_id, year, v AS human_capital_index,
         CAST(row_number() OVER (PARTITION BY year ORDER BY v DESC, country_id ASC) AS INTEGER) AS human_capital_rank
  FROM hc_long
),
pf_clean AS (
  SELECT DISTINCT coalesce(al.canonical, p.n) AS name, p.y2001, p.y2002, p.y2003, p.y2004, p.y2005, p.y2006, p.y2007, p.y2008, p.y2009, p.y2012, p.y2013, p.y2014, p.y2015, p.y2016, p.y2017, p.y2018, p.y2019
  FROM (SELECT replace(trim(replace(upper(country_name), 'İ', 'I'), ' '), '"', '') AS n, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019 FROM press_panel WHERE indicator = 'Press Freedom Index') p
  LEFT JOIN alias al ON al.variant = p.n
  WHERE coalesce(al.canonical, p.n) IS NOT NULL
),
pf_long AS (
  SELECT d.country_id, CAST(substr(u.col, 2) AS INTEGER) AS year, TRY_CAST(CASE WHEN regexp_full_match(trim(u.cell, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(u.cell, ' ') END AS FLOAT) AS v
  FROM (UNPIVOT pf_clean ON y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019 INTO NAME col VALUE cell) u
  JOIN dim d ON d.country_name = u.name
  WHERE TRY_CAST(CASE WHEN regexp_full_match(trim(u.cell, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(u.cell, ' ') END AS FLOAT) IS NOT NULL
),
pf AS (
  SELECT country_id, year, v AS press_freedom_index,
         CAST(row_number() OVER (PARTITION BY year ORDER BY v ASC, country_id ASC) AS INTEGER) AS press_freedom_rank
  FROM pf_long
),
gtemp AS (
  SELECT CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END AS date, year(CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END) AS year, CAST(year(CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END) - (year(CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END) % 10) AS VARCHAR) || 's' AS decade,
         TRY_CAST(CASE WHEN regexp_full_match(trim(LandAverageTemperature, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(LandAverageTemperature, ' ') END AS FLOAT) AS land_avg_temperature
  FROM land_temperatures
),
ct_base AS (
  SELECT dt, trim(replace(upper(Country), 'İ', 'I'), ' ') AS n, TRY_CAST(CASE WHEN regexp_full_match(trim(AverageTemperature, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(AverageTemperature, ' ') END AS FLOAT) AS r,
         TRY_CAST(CASE WHEN regexp_full_match(trim(AverageTemperatureUncertainty, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(AverageTemperatureUncertainty, ' ') END AS FLOAT) AS u
  FROM country_temperatures WHERE TRY_CAST(CASE WHEN regexp_full_match(trim(AverageTemperature, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(AverageTemperature, ' ') END AS FLOAT) IS NOT NULL
),
ct_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, n ORDER BY r ASC, u ASC NULLS LAST) AS rn FROM ct_base
  ) WHERE rn = 1
),
ct_named AS (
  SELECT DISTINCT c.dt, coalesce(al.canonical, replace(c.n, '"', '')) AS name, c.r, c.u
  FROM ct_first c LEFT JOIN alias al ON al.variant = replace(c.n, '"', '')
),
ctemp AS (
  SELECT CASE WHEN regexp_full_match(c.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.dt AS DATE) END AS date, year(CASE WHEN regexp_full_match(c.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.dt AS DATE) END) AS year, CAST(year(CASE WHEN regexp_full_match(c.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.dt AS DATE) END) - (year(CASE WHEN regexp_full_match(c.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.dt AS DATE) END) % 10) AS VARCHAR) || 's' AS decade,
         d.country_id, c.r AS avg_temperature
  FROM ct_named c JOIN dim d ON d.country_name = c.name
),
readings AS (
  SELECT t.*, d.country_name FROM ctemp t JOIN dim d ON d.country_id = t.country_id
),
cities AS (
  SELECT trim(replace(upper(city), 'İ', 'I'), ' ') AS city, trim(replace(upper(state), 'İ', 'I'), ' ') AS state, TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(median_age, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(median_age, ' ') END AS DOUBLE)) AS INTEGER) AS median_age,
         TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(male_population, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(male_population, ' ') END AS DOUBLE)) AS INTEGER) AS male_population, TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(female_population, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(female_population, ' ') END AS DOUBLE)) AS INTEGER) AS female_population,
         TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(total_population, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(total_population, ' ') END AS DOUBLE)) AS INTEGER) AS total_population, TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(number_of_veterans, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(number_of_veterans, ' ') END AS DOUBLE)) AS INTEGER) AS veteran_population,
         TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(foreign_born, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(foreign_born, ' ') END AS DOUBLE)) AS INTEGER) AS foreign_born_population, TRY_CAST(CASE WHEN regexp_full_match(trim(average_household_size, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(average_household_size, ' ') END AS FLOAT) AS average_household_size,
         trim(replace(upper(race), 'İ', 'I'), ' ') AS race, TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(trim(race_count, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(race_count, ' ') END AS DOUBLE)) AS INTEGER) AS count
  FROM city_demographics
)
