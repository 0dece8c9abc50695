, days AS (
  SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS arrival_date
  FROM arrivals WHERE arrival_date IS NOT NULL
),
daily AS (
  SELECT d.arrival_date, count(a.immigration_id) AS count
  FROM days d LEFT JOIN arrivals a ON a.arrival_date = d.arrival_date GROUP BY d.arrival_date
)
SELECT arrival_date, count, avg(count) OVER (ORDER BY arrival_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DOUBLE AS avg_7d
FROM daily
