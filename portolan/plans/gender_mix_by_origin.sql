SELECT origin_country, gender, count(*) AS count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY origin_country) AS share
FROM arrivals GROUP BY origin_country, gender
