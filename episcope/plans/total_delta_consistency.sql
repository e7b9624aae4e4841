WITH d AS (
  SELECT state, district, status, date,
         SUM(CASE WHEN type = 'Total' THEN count END) AS total,
         CAST(COALESCE(SUM(CASE WHEN type = 'Delta' THEN count END), 0) AS BIGINT) AS delta,
         SUM(CASE WHEN type = 'Delta7' THEN count END) AS delta7
  FROM district_series GROUP BY state, district, status, date
)
SELECT a.state, a.district, a.status, a.date, CAST(a.total - b.total AS BIGINT) AS total_change, a.delta,
       CAST(a.total - b.total - a.delta AS BIGINT) AS gap
FROM d a JOIN d b ON a.state = b.state AND a.district = b.district AND a.status = b.status
 AND b.date = a.date - INTERVAL 1 DAY
WHERE a.total IS NOT NULL AND b.total IS NOT NULL AND a.total - b.total <> a.delta
