SELECT origin_country, avg(departure_date - arrival_date)::DOUBLE AS average_days_stayed,
       count(departure_date - arrival_date) AS count
FROM arrivals GROUP BY origin_country HAVING count(departure_date - arrival_date) > 10000
ORDER BY average_days_stayed DESC, origin_country LIMIT 10
