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
),
d AS (SELECT * FROM wide WHERE type = 'Delta'),
r AS (SELECT state, district, date, confirmed,
             row_number() OVER (PARTITION BY state, district ORDER BY confirmed DESC, date) AS rn,
             count(*) OVER (PARTITION BY state, district) AS days
      FROM d)
SELECT state, district, date AS peak_date, confirmed AS peak_confirmed, CAST(days AS BIGINT) AS days
FROM r WHERE rn = 1
