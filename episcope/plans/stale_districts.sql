WITH last AS (
  SELECT state, district, max(date) AS last_date
  FROM district_series
  WHERE type = 'Delta' AND count IS NOT NULL
  GROUP BY state, district
), peers AS (
  SELECT state, max(last_date) AS peers_last_date FROM last GROUP BY state
), st AS (
  SELECT state, max(date) AS state_last_date
  FROM timeseries
  WHERE type = 'Delta' AND count IS NOT NULL
  GROUP BY state
)
SELECT l.state, l.district, l.last_date, p.peers_last_date, st.state_last_date,
       CAST(date_diff('day', l.last_date, p.peers_last_date) AS INTEGER) AS days_behind_peers,
       CAST(date_diff('day', l.last_date, st.state_last_date) AS INTEGER) AS days_behind_state
FROM last l
JOIN peers p ON l.state IS NOT DISTINCT FROM p.state
LEFT JOIN st ON l.state = st.state
