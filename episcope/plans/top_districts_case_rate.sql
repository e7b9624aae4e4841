SELECT state, district, meta_population, total_tested, total_confirmed, total_recovered, total_deceased, total_vaccinated1, total_vaccinated2, delta7_vaccinated1, delta7_vaccinated2, CAST(total_confirmed AS DOUBLE) / NULLIF(meta_population, 0) * 100 AS case_rate
FROM districts ORDER BY case_rate DESC NULLS LAST, state, district LIMIT 5
