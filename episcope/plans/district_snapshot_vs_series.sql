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
latest AS (
  SELECT state, district, confirmed, deceased FROM wide w
  WHERE type = 'Total'
    AND date = (SELECT max(date) FROM wide m WHERE m.state = w.state AND m.district = w.district)
),
snap AS (SELECT DISTINCT state, district, total_confirmed, total_deceased FROM districts)
SELECT s.state, s.district, s.total_confirmed AS snapshot_confirmed, l.confirmed AS series_confirmed,
       s.total_confirmed - l.confirmed AS diff_confirmed,
       s.total_deceased AS snapshot_deceased, l.deceased AS series_deceased,
       s.total_deceased - l.deceased AS diff_deceased
FROM snap s JOIN latest l ON s.state = l.state AND s.district = l.district
