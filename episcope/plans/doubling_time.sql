WITH t AS (
  SELECT state, date, SUM(count) AS t FROM timeseries
  WHERE type = 'Total' AND status = 'Confirmed' GROUP BY state, date HAVING SUM(count) IS NOT NULL
)
SELECT a.state, a.date, CAST(a.t AS BIGINT) AS total_confirmed, CAST(b.t AS BIGINT) AS total_confirmed_7d_ago,
       7 * ln(2) / ln(CAST(a.t AS DOUBLE) / b.t) AS doubling_days
FROM t a JOIN t b ON a.state = b.state AND b.date = a.date - INTERVAL 7 DAY
WHERE a.t > b.t AND b.t > 0
