WITH s AS (
  SELECT state, date_trunc('week', date)::DATE AS week_start,
         CAST(COALESCE(SUM(CASE WHEN status = 'Tested' THEN count END), 0) AS BIGINT) AS state_tested,
         CAST(COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS BIGINT) AS state_confirmed
  FROM timeseries
  WHERE type = 'Delta' AND status IN ('Tested', 'Confirmed') AND state <> 'TT'
  GROUP BY 1, 2
), d AS (
  SELECT state, date_trunc('week', date)::DATE AS week_start,
         CAST(COALESCE(SUM(CASE WHEN status = 'Tested' THEN count END), 0) AS BIGINT) AS district_tested,
         CAST(COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS BIGINT) AS district_confirmed
  FROM district_series
  WHERE type = 'Delta' AND status IN ('Tested', 'Confirmed') AND state <> 'TT'
  GROUP BY 1, 2
), j AS (
  SELECT COALESCE(s.state, d.state) AS state, COALESCE(s.week_start, d.week_start) AS week_start,
         COALESCE(state_tested, 0) AS state_tested, COALESCE(state_confirmed, 0) AS state_confirmed,
         COALESCE(district_tested, 0) AS district_tested,
         COALESCE(district_confirmed, 0) AS district_confirmed
  FROM s FULL JOIN d ON s.state = d.state AND s.week_start = d.week_start
)
SELECT state, week_start, state_tested, state_confirmed, district_tested, district_confirmed,
       CASE WHEN state_tested <> 0 THEN CAST(state_confirmed AS DOUBLE) / state_tested * 100 END AS state_positivity,
       CASE WHEN district_tested <> 0 THEN CAST(district_confirmed AS DOUBLE) / district_tested * 100 END AS district_positivity,
       CASE WHEN state_tested <> 0 THEN CAST(district_tested AS DOUBLE) / state_tested * 100 END AS tested_coverage
FROM j
