WITH reports AS (
  SELECT DISTINCT state, district, date
  FROM district_series
  WHERE type = 'Delta' AND count IS NOT NULL
), firsts AS (
  SELECT state, district, min(date) AS first_date FROM reports GROUP BY state, district
), days AS (
  SELECT state, date, count(*) AS reporting FROM reports GROUP BY state, date
), counted AS (
  SELECT d.state, d.date, d.reporting,
         (SELECT count(*) FROM firsts f
          WHERE f.state IS NOT DISTINCT FROM d.state AND f.first_date <= d.date) AS started
  FROM days d
)
SELECT state, date, CAST(reporting AS BIGINT) AS reporting_districts,
       CAST(started AS BIGINT) AS started_districts,
       CASE WHEN started <> 0 THEN CAST(reporting AS DOUBLE) / started * 100 END AS reporting_percent
FROM counted
