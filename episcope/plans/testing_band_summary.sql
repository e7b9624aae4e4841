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
),
bands AS (
  SELECT testing_ratio_category AS category,
         CAST(SUM(total_tested) AS BIGINT) AS tested, CAST(SUM(total_confirmed) AS BIGINT) AS confirmed,
         CAST(SUM(total_deceased) AS BIGINT) AS deceased, CAST(SUM(total_recovered) AS BIGINT) AS recovered,
         CAST(SUM(delta7_vaccinated1) AS BIGINT) AS vaccinated1, CAST(SUM(delta7_vaccinated2) AS BIGINT) AS vaccinated2,
         CAST(SUM(meta_population) AS BIGINT) AS population
  FROM profile WHERE testing_ratio_category IS NOT NULL GROUP BY testing_ratio_category
)
SELECT *, CAST(deceased AS DOUBLE) / NULLIF(confirmed, 0) * 100 AS death_rate,
       CAST(recovered AS DOUBLE) / NULLIF(confirmed, 0) * 100 AS recovery_rate,
       CAST(CASE WHEN population IS NULL OR vaccinated1 IS NULL OR population = 0 THEN NULL
            WHEN (200 * abs(vaccinated1) + abs(population)) // (2 * abs(population)) > 99999 THEN NULL
            ELSE sign(vaccinated1) * sign(population) * ((200 * abs(vaccinated1) + abs(population)) // (2 * abs(population))) END AS DOUBLE) AS first_vaccine_percent,
       CAST(CASE WHEN population IS NULL OR vaccinated2 IS NULL OR population = 0 THEN NULL
            WHEN (200 * abs(vaccinated2) + abs(population)) // (2 * abs(population)) > 99999 THEN NULL
            ELSE sign(vaccinated2) * sign(population) * ((200 * abs(vaccinated2) + abs(population)) // (2 * abs(population))) END AS DOUBLE) AS second_vaccine_percent,
       CAST(confirmed AS DOUBLE) / NULLIF(population, 0) * 100 AS case_rate
FROM bands ORDER BY first_vaccine_percent DESC NULLS LAST, category
