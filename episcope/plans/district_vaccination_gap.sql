WITH d AS (
  SELECT DISTINCT state, district, meta_population, total_tested, total_confirmed, total_recovered,
         total_deceased, total_vaccinated1, total_vaccinated2, delta7_vaccinated1, delta7_vaccinated2
  FROM districts
), kept AS (
  SELECT state, district, meta_population, total_vaccinated1 FROM d
  WHERE meta_population > 0 AND total_vaccinated1 IS NOT NULL
), st AS (
  SELECT state, SUM(total_vaccinated1) AS doses, SUM(meta_population) AS pop
  FROM kept GROUP BY state
), scored AS (
  SELECT k.state, k.district, k.meta_population, k.total_vaccinated1,
         CAST(k.total_vaccinated1 AS DOUBLE) / k.meta_population * 100 AS district_coverage,
         CASE WHEN st.pop <> 0 THEN CAST(st.doses AS DOUBLE) / st.pop * 100 END AS state_coverage
  FROM kept k JOIN st ON k.state IS NOT DISTINCT FROM st.state
), gaps AS (
  SELECT *, state_coverage - district_coverage AS gap FROM scored
  WHERE state_coverage - district_coverage > 0
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state ORDER BY gap DESC, district) AS rk FROM gaps
)
SELECT state, CAST(rk AS INTEGER) AS rank, district, meta_population AS population,
       total_vaccinated1 AS vaccinated1, district_coverage, state_coverage, gap
FROM ranked WHERE rk <= 3
