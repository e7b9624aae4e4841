WITH s AS (
  SELECT state, date, type, status, CAST(SUM(count) AS BIGINT) AS count
  FROM timeseries WHERE state <> 'TT' GROUP BY state, date, type, status
)
SELECT * FROM s
UNION ALL
SELECT 'TT', date, type, status, CAST(SUM(count) AS BIGINT) FROM s GROUP BY date, type, status
