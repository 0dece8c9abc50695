SELECT decade, country_name, avg(avg_temperature::DOUBLE) AS avg_temperature
FROM readings GROUP BY decade, country_name ORDER BY avg_temperature, decade, country_name LIMIT 10
