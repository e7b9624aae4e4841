WITH d AS (
  SELECT state, district, status, date,
         SUM(CASE WHEN type = 'Total' THEN count END) AS total,
         CAST(COALESCE(SUM(CASE WHEN type = 'Delta' THEN count END), 0) AS BIGINT) AS delta,
         SUM(CASE WHEN type = 'Delta7' THEN count END) AS delta7
  FROM district_series GROUP BY state, district, status, date
)
SELECT a.state, a.district, a.status, a.date, CAST(a.delta7 AS BIGINT) AS reported,
       CAST(SUM(b.delta) AS BIGINT) AS recomputed
FROM d a JOIN d b ON a.state = b.state AND a.district = b.district AND a.status = b.status
 AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
WHERE a.delta7 IS NOT NULL
GROUP BY a.state, a.district, a.status, a.date, a.delta7
HAVING a.delta7 <> SUM(b.delta)
