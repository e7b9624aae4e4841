SELECT 'timeseries' AS table_name, u."check", CAST(u.value AS BIGINT) AS value FROM (
  SELECT COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE count IS NULL) AS null_count,
         COUNT(*) FILTER (WHERE count < 0) AS negative_count,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM timeseries)) AS repeated_rows,
         COUNT(*) FILTER (WHERE type IS NULL OR type NOT IN ('Delta', 'Delta7', 'Total')) AS unknown_type,
         COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Tested', 'Confirmed', 'Recovered', 'Deceased', 'Vaccinated1', 'Vaccinated2', 'Other')) AS unknown_status
  FROM timeseries
) UNPIVOT (value FOR "check" IN (rows, null_count, negative_count, repeated_rows, unknown_type, unknown_status)) u
UNION ALL
SELECT 'district_series' AS table_name, u."check", CAST(u.value AS BIGINT) AS value FROM (
  SELECT COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE count IS NULL) AS null_count,
         COUNT(*) FILTER (WHERE count < 0) AS negative_count,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM district_series)) AS repeated_rows,
         COUNT(*) FILTER (WHERE type IS NULL OR type NOT IN ('Delta', 'Delta7', 'Total')) AS unknown_type,
         COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Tested', 'Confirmed', 'Recovered', 'Deceased', 'Vaccinated1', 'Vaccinated2', 'Other')) AS unknown_status
  FROM district_series
) UNPIVOT (value FOR "check" IN (rows, null_count, negative_count, repeated_rows, unknown_type, unknown_status)) u
UNION ALL
SELECT 'districts', u."check", CAST(u.value AS BIGINT) FROM (
  SELECT COUNT(*) AS rows,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM districts)) AS repeated_rows,
         COUNT(*) FILTER (WHERE meta_population IS NULL) AS null_population,
         COUNT(*) FILTER (WHERE meta_population = 0) AS zero_population,
         COUNT(*) FILTER (WHERE total_tested > meta_population) AS tested_over_population
  FROM districts
) UNPIVOT (value FOR "check" IN (rows, repeated_rows, null_population, zero_population, tested_over_population)) u
