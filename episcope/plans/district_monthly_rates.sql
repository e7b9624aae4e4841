WITH wide AS (
  SELECT state, district, CAST(year(date) AS INTEGER) AS year, monthname(date) AS month, date, type,
         CAST(COALESCE(SUM(CASE WHEN status = 'Tested' THEN count END), 0) AS BIGINT) AS tested,
         CAST(COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(CASE WHEN status = 'Recovered' THEN count END), 0) AS BIGINT) AS recovered,
         CAST(COALESCE(SUM(CASE WHEN status = 'Deceased' THEN count END), 0) AS BIGINT) AS deceased,
         CAST(COALESCE(SUM(CASE WHEN status = 'Vaccinated1' THEN count END), 0) AS BIGINT) AS first_vaccine,
         CAST(COALESCE(SUM(CASE WHEN status = 'Vaccinated2' THEN count END), 0) AS BIGINT) AS second_vaccine,
         CAST(month(date) AS INTEGER) AS month_num
  FROM district_series
  GROUP BY state, district, date, type
)
SELECT state, district, year, month, CAST(SUM(tested) AS BIGINT) AS tested, CAST(SUM(confirmed) AS BIGINT) AS confirmed,
       CAST(SUM(recovered) AS BIGINT) AS recovered, CAST(SUM(deceased) AS BIGINT) AS deceased, CAST(SUM(deceased) AS DOUBLE) / NULLIF(SUM(confirmed), 0) * 100 AS death_rate,
       CAST(SUM(recovered) AS DOUBLE) / NULLIF(SUM(confirmed), 0) * 100 AS recovery_rate
FROM wide WHERE type = 'Delta'
GROUP BY state, district, year, month
