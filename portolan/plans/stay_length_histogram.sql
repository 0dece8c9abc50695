SELECT visa_type, CASE WHEN d IS NULL THEN 'unknown' WHEN d < 0 THEN '<0' WHEN d = 0 THEN '0'
  WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30' WHEN d <= 90 THEN '31-90' WHEN d <= 180 THEN '91-180'
  WHEN d <= 365 THEN '181-365' ELSE '>365' END AS band, count(*) AS count
FROM (SELECT visa_type, CAST(departure_date - arrival_date AS INTEGER) AS d FROM arrivals) GROUP BY 1, 2
