WITH kept AS (
  SELECT state, district, total_deceased,
         CAST(total_deceased AS DOUBLE) / NULLIF(total_confirmed, 0) * 100 AS death_rate
  FROM districts
)
SELECT state, district, total_deceased, death_rate, avg(death_rate) OVER (PARTITION BY state) AS avg_death_rate
FROM kept WHERE death_rate IS NOT NULL
ORDER BY death_rate DESC, state, district
