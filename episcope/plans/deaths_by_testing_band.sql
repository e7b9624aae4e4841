WITH r AS (
  SELECT state, district, meta_population, total_tested, total_confirmed, total_recovered, total_deceased, total_vaccinated1, total_vaccinated2, delta7_vaccinated1, delta7_vaccinated2, CAST(total_tested AS DOUBLE) / NULLIF(meta_population, 0) AS testing_ratio FROM districts
),
profile AS (
  SELECT state, district, meta_population, total_tested, total_confirmed, total_recovered, total_deceased, total_vaccinated1, total_vaccinated2, delta7_vaccinated1, delta7_vaccinated2,
         CASE WHEN testing_ratio >= 0.05 AND testing_ratio <= 0.1 THEN 'Category A'
              WHEN testing_ratio > 0.1 AND testing_ratio <= 0.3 THEN 'Category B'
              WHEN testing_ratio > 0.3 AND testing_ratio <= 0.5 THEN 'Category C'
              WHEN testing_ratio > 0.5 AND testing_ratio <= 0.75 THEN 'Category D'
              WHEN testing_ratio > 0.75 THEN 'Category E' END AS testing_ratio_category,
         testing_ratio,
         CAST(total_deceased AS DOUBLE) / NULLIF(meta_population, 0) AS death_ratio,
         CAST(total_vaccinated1 AS DOUBLE) / NULLIF(meta_population, 0) AS vaccinated1_ratio,
         CAST(total_vaccinated2 AS DOUBLE) / NULLIF(meta_population, 0) AS vaccinated2_ratio
  FROM r
)
SELECT testing_ratio_category, CAST(SUM(total_deceased) AS BIGINT) AS total_death,
       CAST(SUM(total_deceased) AS DOUBLE) / NULLIF(SUM(meta_population), 0) * 100 AS death_ratio
FROM profile WHERE testing_ratio_category IS NOT NULL
GROUP BY testing_ratio_category
ORDER BY total_death ASC NULLS FIRST
