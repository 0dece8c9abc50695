, monthly AS (
  SELECT country_name, date_trunc('month', date)::DATE AS month, avg(avg_temperature::DOUBLE) AS v
  FROM readings WHERE date IS NOT NULL GROUP BY ALL
),
calendar AS (
  SELECT country_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly GROUP BY country_name
),
gaps AS (
  SELECT c.country_name, c.month, m.v,
         (SELECT max(e.month) FROM monthly e WHERE e.country_name = c.country_name AND month(e.month) = month(c.month) AND e.month < c.month) AS earlier,
         (SELECT min(l.month) FROM monthly l WHERE l.country_name = c.country_name AND month(l.month) = month(c.month) AND l.month > c.month) AS later
  FROM calendar c LEFT JOIN monthly m USING (country_name, month)
)
SELECT g.country_name, g.month, CAST(year(g.month) // 10 * 10 AS VARCHAR) || 's' AS decade,
       coalesce(g.v, e.v + (l.v - e.v) * (year(g.month) - year(g.earlier)) / (year(g.later) - year(g.earlier)), e.v, l.v) AS avg_temperature,
       g.v IS NULL AS filled
FROM gaps g LEFT JOIN monthly e ON e.country_name = g.country_name AND e.month = g.earlier
LEFT JOIN monthly l ON l.country_name = g.country_name AND l.month = g.later
