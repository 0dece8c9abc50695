SELECT destination_city, residence_city, count(*) AS count FROM arrivals GROUP BY 1, 2 ORDER BY count DESC, destination_city, residence_city LIMIT 20
