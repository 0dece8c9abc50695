SELECT country_name, CAST(count(DISTINCT source) AS INTEGER) AS sources,
       bool_or(source = 'gdp') AS in_gdp, bool_or(source = 'human_capital') AS in_human_capital,
       bool_or(source = 'press_freedom') AS in_press_freedom, bool_or(source = 'temperature') AS in_temperature,
       bool_or(source = 'arrivals') AS in_arrivals
FROM name_sources GROUP BY country_name
