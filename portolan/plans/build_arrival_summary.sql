SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(origin_country) = 0 THEN 'origin_country' END,
         CASE WHEN grouping(residence_city) = 0 THEN 'residence_city' END, CASE WHEN grouping(visa_type) = 0 THEN 'visa_type' END), ''), 'total') AS level,
       month, origin_country, residence_city, visa_type, count(*) AS arrivals,
       count(departure_date - arrival_date) AS stays, avg(departure_date - arrival_date)::DOUBLE AS mean_stay_days
FROM (SELECT *, CAST(month(arrival_date) AS INTEGER) AS month FROM arrivals)
GROUP BY CUBE (month, origin_country, residence_city, visa_type)
