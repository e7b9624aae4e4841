WITH v AS (
  SELECT state, date, status, SUM(count) AS v FROM timeseries
  WHERE type = 'Total' AND status IN ('Vaccinated1', 'Vaccinated2') GROUP BY state, date, status
),
r AS (SELECT DISTINCT t.state, p.population FROM timeseries t JOIN population p ON t.state = p.state_code)
SELECT r.state, r.population,
       (SELECT min(date) FROM v WHERE v.state = r.state AND status = 'Vaccinated1' AND v.v * 2 >= r.population) AS first_half_date,
       (SELECT min(date) FROM v WHERE v.state = r.state AND status = 'Vaccinated2' AND v.v * 2 >= r.population) AS second_half_date
FROM r
