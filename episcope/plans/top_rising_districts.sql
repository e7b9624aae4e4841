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
e AS (SELECT max(date) AS e FROM district_series),
s AS (
  SELECT state, district,
         CAST(COALESCE(SUM(CASE WHEN date BETWEEN e - INTERVAL 6 DAY AND e THEN confirmed END), 0) AS BIGINT) AS last7,
         CAST(COALESCE(SUM(CASE WHEN date BETWEEN e - INTERVAL 13 DAY AND e - INTERVAL 7 DAY THEN confirmed END), 0) AS BIGINT) AS prev7
  FROM wide, e WHERE type = 'Delta' GROUP BY state, district
),
r AS (SELECT *, last7 - prev7 AS growth,
             CAST(last7 - prev7 AS DOUBLE) / NULLIF(prev7, 0) * 100 AS pct_change,
             row_number() OVER (PARTITION BY state ORDER BY last7 - prev7 DESC, district) AS rank
      FROM s)
SELECT state, CAST(rank AS INTEGER) AS rank, district, last7, prev7, growth, pct_change FROM r WHERE rank <= 3
