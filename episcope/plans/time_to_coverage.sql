WITH days AS (
    SELECT state, district, date, sum(count) AS n
    FROM (SELECT DISTINCT state, district, date, count FROM district_series
          WHERE type = 'Delta' AND status = 'Vaccinated1' AND count IS NOT NULL AND state <> 'TT')
    GROUP BY ALL
), totals AS (
    SELECT state, district, date, sum(n) OVER (PARTITION BY state, district ORDER BY date) AS total FROM days
), doses AS (
    -- The running total without negative days: the least total of the day or any later one, at least 0.
    SELECT state, district, date, greatest(min(total) OVER (
        PARTITION BY state, district ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS given
    FROM totals
), times AS (
    SELECT d.state, d.district, min(date) FILTER (WHERE given > 0) AS first,
           min(date) FILTER (WHERE given >= 0.7 * meta_population) AS reached, max(date) AS last
    FROM doses d JOIN (SELECT DISTINCT state, district, meta_population FROM districts WHERE meta_population > 0) USING (state, district)
    GROUP BY ALL HAVING first IS NOT NULL
), observed AS (
    SELECT place AS state, coalesce(reached, last) - first AS n, reached IS NOT NULL AS event
    FROM times, (VALUES (true), (false)) AS level(own), LATERAL (SELECT CASE WHEN own THEN state ELSE 'TT' END AS place)
), steps AS (
    SELECT DISTINCT state, 0 AS days FROM observed UNION SELECT state, n FROM observed WHERE event
), risks AS (
    SELECT s.state, s.days, count(*) FILTER (WHERE n >= days) AS at_risk, count(*) FILTER (WHERE n = days AND event) AS reached
    FROM steps s JOIN observed USING (state) GROUP BY ALL
)
SELECT state, days, at_risk, reached,
       product(1 - reached / at_risk) OVER (PARTITION BY state ORDER BY days) AS not_reached
FROM risks
