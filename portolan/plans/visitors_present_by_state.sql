SELECT residence_city AS state, d::DATE AS day, count(*) AS visitors
FROM fact JOIN (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS d) ON d BETWEEN arrival_date AND departure_date
GROUP BY 1, 2
