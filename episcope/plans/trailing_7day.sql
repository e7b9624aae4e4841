WITH d AS (
  SELECT state, status, date, CAST(COALESCE(SUM(count), 0) AS BIGINT) AS value
  FROM timeseries WHERE type = 'Delta' GROUP BY state, status, date
)
SELECT a.state, a.status, a.date, CAST(SUM(b.value) AS BIGINT) AS sum7, SUM(b.value) / 7.0 AS mean7
FROM d a JOIN d b ON a.state = b.state AND a.status = b.status
 AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.state, a.status, a.date
