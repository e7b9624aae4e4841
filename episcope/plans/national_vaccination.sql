SELECT CAST(SUM(delta7_vaccinated1) AS DOUBLE) / NULLIF(SUM(meta_population), 0) * 100 AS first_vaccine_percent,
       CAST(SUM(delta7_vaccinated2) AS DOUBLE) / NULLIF(SUM(meta_population), 0) * 100 AS second_vaccine_percent
FROM districts
