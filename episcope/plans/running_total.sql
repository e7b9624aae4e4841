WITH d AS (
  SELECT state, status, date, CAST(COALESCE(SUM(count), 0) AS BIGINT) AS value
  FROM timeseries WHERE type = 'Delta' GROUP BY state, status, date
)
SELECT state, status, date,
       CAST(SUM(value) OVER (PARTITION BY state, status ORDER BY date
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM d
