SELECT destination_city, count(DISTINCT origin_country) AS origins, count(*) AS arrivals
FROM arrivals GROUP BY destination_city
