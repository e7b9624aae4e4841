WITH kept AS (
  SELECT * FROM (
    SELECT state, district, delta7_vaccinated1, delta7_vaccinated2, meta_population,
           CAST(CASE WHEN meta_population IS NULL OR delta7_vaccinated1 IS NULL OR meta_population = 0 THEN NULL
            WHEN (200 * abs(delta7_vaccinated1) + abs(meta_population)) // (2 * abs(meta_population)) > 99999 THEN NULL
            ELSE sign(delta7_vaccinated1) * sign(meta_population) * ((200 * abs(delta7_vaccinated1) + abs(meta_population)) // (2 * abs(meta_population))) END AS DOUBLE) AS first_vaccine_percent,
           CAST(CASE WHEN meta_population IS NULL OR delta7_vaccinated2 IS NULL OR meta_population = 0 THEN NULL
            WHEN (200 * abs(delta7_vaccinated2) + abs(meta_population)) // (2 * abs(meta_population)) > 99999 THEN NULL
            ELSE sign(delta7_vaccinated2) * sign(meta_population) * ((200 * abs(delta7_vaccinated2) + abs(meta_population)) // (2 * abs(meta_population))) END AS DOUBLE) AS second_vaccine_percent
    FROM districts)
  WHERE first_vaccine_percent IS NOT NULL
)
SELECT k.*, m.avg_first_vaccine_rate, m.avg_second_vaccine_rate
FROM (SELECT * FROM kept ORDER BY first_vaccine_percent ASC, state, district LIMIT 5) k,
     (SELECT avg(first_vaccine_percent) AS avg_first_vaccine_rate,
             avg(second_vaccine_percent) AS avg_second_vaccine_rate FROM kept) m
ORDER BY first_vaccine_percent ASC, state, district
