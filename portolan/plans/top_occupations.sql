SELECT job, count(*) AS count FROM arrivals WHERE job IS NOT NULL GROUP BY job ORDER BY count DESC, job LIMIT 10
