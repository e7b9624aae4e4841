WITH kept AS (
  SELECT state, district, total_confirmed, meta_population,
         CAST(total_confirmed AS DOUBLE) / NULLIF(meta_population, 0) * 100 AS case_rate
  FROM districts WHERE total_confirmed IS NOT NULL AND meta_population IS NOT NULL
)
SELECT * FROM (
  SELECT *, avg(case_rate) OVER (PARTITION BY state) AS avg_case_rate FROM kept
) ORDER BY case_rate DESC NULLS LAST, state, district LIMIT 5
