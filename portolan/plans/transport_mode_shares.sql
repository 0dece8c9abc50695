SELECT transportation_type, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM arrivals GROUP BY transportation_type
