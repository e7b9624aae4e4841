WITH d AS (
  SELECT state, district, date, bool_or(type = 'Delta') AS has_delta,
         CAST(COALESCE(SUM(CASE WHEN type = 'Delta' AND status = 'Confirmed' THEN count END), 0) AS BIGINT) AS confirmed
  FROM district_series GROUP BY state, district, date
),
b AS (
  SELECT a.state, a.district, a.date, a.has_delta, a.confirmed,
         COALESCE((SELECT SUM(p.confirmed) FROM d p WHERE p.state = a.state AND p.district = a.district
                   AND p.date BETWEEN a.date - INTERVAL 7 DAY AND a.date - INTERVAL 1 DAY), 0) / 7.0 AS baseline
  FROM d a
)
SELECT state, district, date, confirmed, baseline FROM b
WHERE has_delta AND confirmed >= 20 AND confirmed > 3 * baseline
