WITH s AS (SELECT DISTINCT state AS state_code FROM timeseries),
p AS (SELECT DISTINCT state_code FROM population)
SELECT state_code, 'series_only' AS side FROM s WHERE state_code NOT IN (SELECT state_code FROM p)
UNION ALL
SELECT state_code, 'population_only' FROM p WHERE state_code NOT IN (SELECT state_code FROM s)
