WITH totals AS (
  SELECT state, date, SUM(count) AS vaccinated1 FROM timeseries
  WHERE status = 'Vaccinated1' AND type = 'Total' GROUP BY state, date HAVING SUM(count) IS NOT NULL
),
latest AS (SELECT * FROM totals t WHERE date = (SELECT max(date) FROM totals m WHERE m.state = t.state)),
daily AS (
  SELECT state, date, COALESCE(SUM(count), 0) AS v FROM timeseries
  WHERE status = 'Vaccinated1' AND type = 'Delta' GROUP BY state, date
),
j AS (
  SELECT l.state, p.population, l.date AS as_of, CAST(l.vaccinated1 AS BIGINT) AS vaccinated1,
         COALESCE((SELECT SUM(v) FROM daily d WHERE d.state = l.state AND d.date <= l.date
                   AND d.date > l.date - INTERVAL 7 DAY), 0) / 7.0 AS daily_pace
  FROM latest l JOIN population p ON p.state_code = l.state
)
SELECT state, population, as_of, vaccinated1,
       CAST(vaccinated1 AS DOUBLE) / NULLIF(population, 0) * 100 AS coverage_percent,
       daily_pace,
       CAST(CASE WHEN 0.7 * population - vaccinated1 <= 0 THEN 0
                 WHEN daily_pace > 0 THEN ceil((0.7 * population - vaccinated1) / daily_pace) END AS BIGINT) AS days_to_target
FROM j
