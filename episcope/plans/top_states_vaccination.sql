WITH s AS (
  SELECT state, SUM(delta7_vaccinated1) AS v1, SUM(delta7_vaccinated2) AS v2, SUM(meta_population) AS pop,
         SUM(total_confirmed) AS confirmed, SUM(total_deceased) AS deceased
  FROM districts GROUP BY state
)
SELECT state, CAST(CASE WHEN pop IS NULL OR v1 IS NULL OR pop = 0 THEN NULL
            WHEN (200 * abs(v1) + abs(pop)) // (2 * abs(pop)) > 99999 THEN NULL
            ELSE sign(v1) * sign(pop) * ((200 * abs(v1) + abs(pop)) // (2 * abs(pop))) END AS DOUBLE) AS first_vaccine_percent,
       CAST(CASE WHEN pop IS NULL OR v2 IS NULL OR pop = 0 THEN NULL
            WHEN (200 * abs(v2) + abs(pop)) // (2 * abs(pop)) > 99999 THEN NULL
            ELSE sign(v2) * sign(pop) * ((200 * abs(v2) + abs(pop)) // (2 * abs(pop))) END AS DOUBLE) AS second_vaccine_percent,
       CAST(deceased AS DOUBLE) / NULLIF(confirmed, 0) * 100 AS death_rate
FROM s ORDER BY second_vaccine_percent DESC NULLS LAST, state LIMIT 5
