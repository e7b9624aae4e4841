WITH d AS (
  SELECT DISTINCT state, district, CAST(total_confirmed AS DOUBLE) / NULLIF(meta_population, 0) * 100 AS case_rate
  FROM (SELECT DISTINCT * FROM districts)
),
k AS (SELECT * FROM d WHERE case_rate IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY state ORDER BY case_rate) AS rk,
             count(*) OVER (PARTITION BY state) AS n FROM k)
SELECT state, district, case_rate, CAST(rk AS INTEGER) AS rank,
       CASE WHEN n = 1 THEN 0.0 ELSE CAST(rk - 1 AS DOUBLE) / (n - 1) END AS percentile
FROM r
