SELECT decade, avg(land_avg_temperature::DOUBLE) AS land_avg_temperature
FROM gtemp GROUP BY decade ORDER BY decade DESC LIMIT 100
