WITH d AS (
  SELECT DISTINCT state, district, meta_population, total_tested, total_confirmed, total_recovered,
         total_deceased, total_vaccinated1, total_vaccinated2, delta7_vaccinated1, delta7_vaccinated2
  FROM districts
), a AS (
  SELECT state, district, meta_population,
         total_confirmed - (total_recovered + total_deceased) AS active
  FROM d
  WHERE total_confirmed - (total_recovered + total_deceased) IS NOT NULL
), st AS (
  SELECT state, SUM(active) AS state_active FROM a GROUP BY state
)
SELECT a.state, a.district, a.meta_population AS population, CAST(a.active AS BIGINT) AS active,
       CASE WHEN a.meta_population > 0 THEN CAST(a.active AS DOUBLE) / a.meta_population * 100000 END
         AS active_per_100k,
       CASE WHEN st.state_active <> 0 THEN CAST(a.active AS DOUBLE) / st.state_active * 100 END AS state_share,
       CAST(RANK() OVER (PARTITION BY a.state ORDER BY a.active DESC, a.district) AS INTEGER) AS rank
FROM a JOIN st ON a.state IS NOT DISTINCT FROM st.state
