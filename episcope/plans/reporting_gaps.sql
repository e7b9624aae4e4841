WITH d AS (SELECT DISTINCT state, district, date FROM district_series WHERE type = 'Delta'),
g AS (SELECT *, date_diff('day', lag(date) OVER (PARTITION BY state, district ORDER BY date), date) - 1 AS gap FROM d)
SELECT state, district, min(date) AS first_date, max(date) AS last_date, CAST(COUNT(*) AS BIGINT) AS reported_days,
       CAST(date_diff('day', min(date), max(date)) + 1 - COUNT(*) AS BIGINT) AS missing_days,
       CAST(COALESCE(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY state, district
