SELECT * FROM gdp
