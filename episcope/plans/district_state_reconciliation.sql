WITH r AS (
  SELECT state, date, status, CAST(COALESCE(SUM(count), 0) AS BIGINT) AS reported
  FROM timeseries WHERE type = 'Delta' AND state <> 'TT' GROUP BY state, date, status
),
d AS (
  SELECT state, date, status, CAST(COALESCE(SUM(count), 0) AS BIGINT) AS from_districts
  FROM district_series WHERE type = 'Delta' AND state <> 'TT' GROUP BY state, date, status
)
SELECT COALESCE(r.state, d.state) AS state, COALESCE(r.date, d.date) AS date,
       COALESCE(r.status, d.status) AS status,
       COALESCE(reported, 0) AS reported, COALESCE(from_districts, 0) AS from_districts,
       COALESCE(reported, 0) - COALESCE(from_districts, 0) AS diff
FROM r FULL OUTER JOIN d ON r.state = d.state AND r.date = d.date AND r.status = d.status
