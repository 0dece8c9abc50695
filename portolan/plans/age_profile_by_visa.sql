SELECT visa_type, CASE WHEN age IS NULL OR age < 0 OR age > 110 THEN 'unknown' WHEN age >= 80 THEN '80+'
  ELSE CAST((age // 10) * 10 AS VARCHAR) || '-' || CAST((age // 10) * 10 + 9 AS VARCHAR) END AS band, count(*) AS count
FROM (SELECT visa_type, 2016 - birth_year AS age FROM arrivals) GROUP BY 1, 2
