SELECT state, date, type, status, CAST(SUM(count) AS BIGINT) AS count, CAST(COUNT(*) AS BIGINT) AS rows
FROM district_series GROUP BY state, date, type, status
