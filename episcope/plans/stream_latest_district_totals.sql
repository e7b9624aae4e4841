WITH t AS (SELECT * FROM district_series WHERE type = 'Total' AND count IS NOT NULL),
l AS (SELECT state, district, status, max(date) AS latest_date FROM t GROUP BY ALL)
SELECT l.state, l.district, l.status, l.latest_date, max(t.count) AS value
FROM l JOIN t ON t.state = l.state AND t.district = l.district AND t.status = l.status AND t.date = l.latest_date
GROUP BY ALL
