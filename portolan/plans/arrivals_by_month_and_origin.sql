SELECT origin_country, CAST(month(arrival_date) AS INTEGER) AS month, count(*) AS count
FROM arrivals GROUP BY 1, 2
