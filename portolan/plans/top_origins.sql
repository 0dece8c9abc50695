SELECT origin_country, count(*) AS count FROM arrivals GROUP BY origin_country ORDER BY count DESC, origin_country LIMIT 10
