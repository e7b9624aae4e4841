WITH wide AS (
  SELECT state, district, date,
         CAST(COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(CASE WHEN status = 'Deceased' THEN count END), 0) AS BIGINT) AS deceased
  FROM district_series WHERE type = 'Delta'
  GROUP BY state, district, date
)
SELECT a.state, a.district, a.date, CAST(SUM(b.deceased) AS BIGINT) AS deaths28,
       CAST(SUM(b.confirmed) AS BIGINT) AS cases28,
       CASE WHEN SUM(b.confirmed) > 0 THEN CAST(SUM(b.deceased) AS DOUBLE) / SUM(b.confirmed) * 100 END AS cfr
FROM wide a JOIN wide b ON a.state = b.state AND a.district = b.district
 AND b.date BETWEEN a.date - INTERVAL 27 DAY AND a.date
GROUP BY a.state, a.district, a.date
