SELECT decade, country_name, avg(avg_temperature::DOUBLE) AS avg_temperature
FROM readings WHERE country_name = 'GREENLAND' GROUP BY decade, country_name ORDER BY decade DESC LIMIT 100
