SELECT origin_country, count(*) AS arrivals, count(*) FILTER (WHERE departure_date IS NULL) AS missing,
       count(*) FILTER (WHERE departure_date IS NULL)::DOUBLE / count(*) AS missing_rate
FROM arrivals GROUP BY origin_country
