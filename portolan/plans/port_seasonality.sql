SELECT destination_city, month(arrival_date)::INT AS month, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY destination_city)::DOUBLE AS share
FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1, 2
