, per_month AS (
  SELECT CAST(month(arrival_date) AS INTEGER) AS month, origin_country, count(*) AS count
  FROM arrivals WHERE arrival_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, origin_country, count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY count DESC, origin_country) AS rank FROM per_month
) WHERE rank <= 3
