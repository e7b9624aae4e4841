WITH daily AS (
  SELECT state, CAST(year(date) AS INTEGER) AS year, monthname(date) AS month, date, type,
         CAST(COALESCE(SUM(CASE WHEN status = 'Tested' THEN count END), 0) AS BIGINT) AS tested,
         CAST(COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(CASE WHEN status = 'Recovered' THEN count END), 0) AS BIGINT) AS recovered,
         CAST(COALESCE(SUM(CASE WHEN status = 'Deceased' THEN count END), 0) AS BIGINT) AS deceased,
         CAST(COALESCE(SUM(CASE WHEN status = 'Vaccinated1' THEN count END), 0) AS BIGINT) AS first_vaccine,
         CAST(COALESCE(SUM(CASE WHEN status = 'Vaccinated2' THEN count END), 0) AS BIGINT) AS second_vaccine,
         CAST(month(date) AS INTEGER) AS month_num
  FROM timeseries
  GROUP BY state, date, type
),
latest AS (
  SELECT state AS state_code, type, tested, confirmed, recovered, deceased,
         first_vaccine AS vaccinated1, second_vaccine AS vaccinated2
  FROM daily d
  WHERE date = (SELECT max(date) FROM daily m WHERE m.state = d.state)
),
joined AS (
  SELECT l.*, p.population,
         sign(l.vaccinated1) * ((200 * abs(l.vaccinated1) + p.population) // (2 * p.population)) AS k1,
         sign(l.vaccinated2) * ((200 * abs(l.vaccinated2) + p.population) // (2 * p.population)) AS k2
  FROM latest l JOIN population p ON l.state_code = p.state_code
  WHERE l.type = 'Total' AND p.population > 0
  UNION ALL
  SELECT l.*, p.population, NULL, NULL
  FROM latest l JOIN population p ON l.state_code = p.state_code
  WHERE l.type = 'Total' AND p.population = 0
)
SELECT state_code, type, tested, confirmed, recovered, deceased, vaccinated1, vaccinated2, population,
       CAST(CASE WHEN abs(k1) > 99999 THEN NULL ELSE k1 END AS DOUBLE) AS first_vaccine_percent,
       CAST(CASE WHEN abs(k2) > 99999 THEN NULL ELSE k2 END AS DOUBLE) AS second_vaccine_percent,
       CAST(deceased AS DOUBLE) / NULLIF(confirmed, 0) * 100 AS death_rate,
       CAST(recovered AS DOUBLE) / NULLIF(confirmed, 0) * 100 AS recovery_rate
FROM joined
ORDER BY first_vaccine_percent DESC NULLS LAST, state_code
