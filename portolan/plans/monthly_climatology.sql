SELECT country_name, CAST(month(date) AS INTEGER) AS month, avg(avg_temperature::DOUBLE) AS mean_temperature, count(*) AS readings
FROM readings WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
