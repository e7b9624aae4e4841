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
, totals AS (
  SELECT state, date, confirmed AS c, confirmed - recovered - deceased AS i
  FROM daily WHERE type = 'Total'
), deltas AS (
  SELECT state, date, confirmed AS new_cases, recovered + deceased AS new_removed
  FROM daily WHERE type = 'Delta'
), pop AS (
  SELECT state_code AS state, population AS n FROM population
), days AS (
  SELECT t.state, t.c, t.i, d.new_cases, d.new_removed, p.n,
         CAST(p.n - t.c AS DOUBLE) * t.i / p.n AS x
  FROM totals t
  JOIN deltas d ON t.state = d.state AND t.date + 1 = d.date
  JOIN pop p ON t.state = p.state
  WHERE p.n > 0 AND t.i > 0
), fit AS (
  SELECT state, n AS population, count(*) AS days,
         SUM(x * new_cases) AS sxy, SUM(x * x) AS sxx,
         SUM(CAST(i AS DOUBLE) * new_removed) AS siy, SUM(CAST(i AS DOUBLE) * i) AS sii
  FROM days GROUP BY state, n
), rates AS (
  SELECT state, population, days,
         CASE WHEN sxx > 0 THEN sxy / sxx END AS beta,
         CASE WHEN sii > 0 THEN siy / sii END AS gamma
  FROM fit
)
SELECT *, CASE WHEN gamma > 0 THEN beta / gamma END AS r0 FROM rates
