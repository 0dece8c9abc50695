SELECT immigration_id, origin_country, arrival_date, departure_date,
       CAST(departure_date - arrival_date AS INTEGER) AS days
FROM arrivals WHERE departure_date < arrival_date
