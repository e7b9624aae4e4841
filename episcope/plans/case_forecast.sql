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
)
, rows AS (
  SELECT state, CAST(date - DATE '1970-01-01' AS BIGINT) AS day, greatest(confirmed, 0) AS cases
  FROM daily WHERE type = 'Delta'
), last AS (
  SELECT state, max(day) AS last_day FROM rows GROUP BY state
), recent AS (
  SELECT r.state, l.last_day, r.day, ln(1 + CAST(r.cases AS DOUBLE)) AS y
  FROM rows r JOIN last l ON r.state = l.state
  WHERE r.day > l.last_day - 28
), fit AS (
  SELECT state, last_day, count(*) AS fit_days,
         COALESCE(regr_slope(y, day), 0.0) AS slope, avg(y) AS ybar, avg(day) AS xbar
  FROM recent GROUP BY state, last_day
), steps AS (
  SELECT state, last_day, fit_days, slope, ybar - slope * xbar AS intercept,
         UNNEST(generate_series(1, 14)) AS horizon
  FROM fit
)
SELECT state, CAST(DATE '1970-01-01' + CAST(last_day + horizon AS INTEGER) AS DATE) AS date,
       CAST(horizon AS INTEGER) AS horizon,
       greatest(exp(intercept + slope * (last_day + horizon)) - 1, 0.0) AS forecast_confirmed,
       exp(slope) - 1 AS daily_growth, fit_days
FROM steps
