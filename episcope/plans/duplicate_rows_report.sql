SELECT state, district, date, type, status, count, CAST(COUNT(*) AS BIGINT) AS copies
FROM district_series GROUP BY ALL HAVING COUNT(*) > 1
