WITH d AS (SELECT DISTINCT * FROM districts),
s AS (
  SELECT state, district, total_confirmed, SUM(total_confirmed) OVER (PARTITION BY state) AS state_confirmed FROM d
),
sh AS (SELECT *, CAST(total_confirmed AS DOUBLE) / NULLIF(state_confirmed, 0) * 100 AS share FROM s)
SELECT state, district, total_confirmed, CAST(state_confirmed AS BIGINT) AS state_confirmed, share,
       CAST(row_number() OVER (PARTITION BY state ORDER BY share DESC NULLS LAST, district) AS INTEGER) AS rank
FROM sh
