SELECT state, district, meta_population, total_tested, total_confirmed, total_recovered, total_deceased, total_vaccinated1, total_vaccinated2, delta7_vaccinated1, delta7_vaccinated2, CAST(total_deceased AS DOUBLE) / NULLIF(total_confirmed, 0) * 100 AS death_rate,
       CAST(total_recovered AS DOUBLE) / NULLIF(total_confirmed, 0) * 100 AS recovery_rate
FROM districts ORDER BY death_rate DESC NULLS LAST, state, district LIMIT 5
