SELECT visa_type, count(*) AS count FROM arrivals GROUP BY visa_type ORDER BY count DESC
