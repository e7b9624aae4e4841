WITH t AS (
  SELECT state, district, date, SUM(count) AS t
  FROM district_series
  WHERE type = 'Total' AND status = 'Confirmed'
  GROUP BY state, district, date
  HAVING SUM(count) IS NOT NULL
), p AS (
  SELECT a.state, a.district, a.date, a.t, b.t AS t0
  FROM t a JOIN t b
    ON a.state IS NOT DISTINCT FROM b.state AND a.district IS NOT DISTINCT FROM b.district
   AND b.date = CAST(a.date - INTERVAL 7 DAY AS DATE)
  WHERE a.t > b.t AND b.t > 0
), latest AS (
  SELECT * FROM p
  WHERE date = (SELECT max(date) FROM p m
                WHERE m.state IS NOT DISTINCT FROM p.state AND m.district IS NOT DISTINCT FROM p.district)
), scored AS (
  SELECT state, district, date, CAST(t AS BIGINT) AS total_confirmed,
         CAST(t0 AS BIGINT) AS total_confirmed_earlier,
         7 * ln(2.0) / ln(CAST(t AS DOUBLE) / CAST(t0 AS DOUBLE)) AS doubling_days
  FROM latest
)
SELECT *, CAST(RANK() OVER (PARTITION BY state ORDER BY doubling_days, district) AS INTEGER) AS state_rank
FROM scored
