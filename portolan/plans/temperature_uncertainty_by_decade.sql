, t AS (
  SELECT CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END AS d,
         TRY_CAST(CASE WHEN regexp_full_match(trim(LandAverageTemperatureUncertainty, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN trim(LandAverageTemperatureUncertainty, ' ') END AS FLOAT) AS u
  FROM land_temperatures
)
SELECT CAST(year(d) - (year(d) % 10) AS VARCHAR) || 's' AS decade, count(u) AS readings, avg(u::DOUBLE) AS mean_uncertainty
FROM t WHERE d IS NOT NULL GROUP BY 1
