SELECT visa_type, month(arrival_date)::INT AS month, count(*) AS count FROM fact GROUP BY 1, 2
