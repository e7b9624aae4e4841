WITH daily AS (
  SELECT state, district, date,
         SUM(CASE WHEN status = 'Vaccinated1' THEN count END) AS v1,
         COALESCE(SUM(CASE WHEN status = 'Vaccinated2' THEN count END), 0) AS v2
  FROM district_series
  WHERE type = 'Total' AND status IN ('Vaccinated1', 'Vaccinated2')
  GROUP BY state, district, date
), kept AS (
  SELECT * FROM daily WHERE v1 IS NOT NULL
), latest AS (
  SELECT k.* FROM kept k
  WHERE k.date = (SELECT max(date) FROM kept m
                  WHERE m.state IS NOT DISTINCT FROM k.state
                    AND m.district IS NOT DISTINCT FROM k.district)
), st AS (
  SELECT state, SUM(v1) AS sv1, SUM(v2) AS sv2 FROM latest GROUP BY state
)
SELECT l.state, l.district, l.date AS as_of, CAST(l.v1 AS BIGINT) AS vaccinated1,
       CAST(l.v2 AS BIGINT) AS vaccinated2,
       CASE WHEN l.v1 <> 0 THEN CAST(l.v2 AS DOUBLE) / l.v1 * 100 END AS completion_percent,
       CASE WHEN st.sv1 <> 0 THEN CAST(st.sv2 AS DOUBLE) / st.sv1 * 100 END AS state_completion_percent
FROM latest l JOIN st ON l.state IS NOT DISTINCT FROM st.state
