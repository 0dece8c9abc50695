SELECT residence_city, count(*) AS count FROM arrivals GROUP BY residence_city ORDER BY count DESC, residence_city LIMIT 10
