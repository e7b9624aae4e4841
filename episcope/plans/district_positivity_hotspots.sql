WITH weekly AS (
  SELECT state, district, date_trunc('week', date)::DATE AS week_start,
         CAST(COALESCE(SUM(CASE WHEN status = 'Tested' THEN count END), 0) AS BIGINT) AS tested,
         CAST(COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS BIGINT) AS confirmed
  FROM district_series
  WHERE type = 'Delta' AND status IN ('Tested', 'Confirmed')
  GROUP BY state, district, week_start
), kept AS (
  SELECT * FROM weekly WHERE tested > 0
), st AS (
  SELECT state, week_start, SUM(tested) AS st_tested, SUM(confirmed) AS st_confirmed
  FROM kept GROUP BY state, week_start
), scored AS (
  SELECT k.state, k.week_start, k.district, k.tested, k.confirmed,
         CAST(k.confirmed AS DOUBLE) / k.tested * 100 AS positivity,
         CASE WHEN st.st_tested <> 0 THEN CAST(st.st_confirmed AS DOUBLE) / st.st_tested * 100 END
           AS state_positivity
  FROM kept k JOIN st ON k.state IS NOT DISTINCT FROM st.state AND k.week_start = st.week_start
), gaps AS (
  SELECT *, positivity - state_positivity AS excess FROM scored WHERE positivity - state_positivity > 0
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state, week_start ORDER BY excess DESC, district) AS rk
  FROM gaps
)
SELECT state, week_start, CAST(rk AS INTEGER) AS rank, district, tested, confirmed, positivity,
       state_positivity, excess
FROM ranked WHERE rk <= 3
