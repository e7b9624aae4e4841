WITH s AS (
  SELECT state, CAST(date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS DATE) AS week_start,
         CAST(COALESCE(SUM(CASE WHEN status = 'Tested' THEN count END), 0) AS BIGINT) AS tested,
         CAST(COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS BIGINT) AS confirmed
  FROM district_series WHERE type = 'Delta' AND status IN ('Tested', 'Confirmed')
  GROUP BY 1, 2
)
SELECT *, CAST(confirmed AS DOUBLE) / NULLIF(tested, 0) * 100 AS positivity FROM s
