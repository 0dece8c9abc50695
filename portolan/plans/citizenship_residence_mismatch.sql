SELECT origin_country, count(*) AS arrivals,
       count(*) FILTER (WHERE citizenship IS DISTINCT FROM origin_country) AS mismatched,
       count(*) FILTER (WHERE citizenship IS DISTINCT FROM origin_country)::DOUBLE / count(*) AS mismatch_rate
FROM (SELECT a.origin_country, coalesce(al.canonical, a.c) AS citizenship
      FROM (SELECT origin_country, replace(trim(replace(upper(origin_city), 'İ', 'I'), ' '), '"', '') AS c FROM arrivals) a
      LEFT JOIN alias al ON al.variant = a.c)
GROUP BY origin_country
