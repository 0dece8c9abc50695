SELECT destination_city, count(*) AS count FROM arrivals GROUP BY destination_city ORDER BY count DESC, destination_city LIMIT 10
