SELECT state, district, date, status, count FROM district_series WHERE type = 'Delta' AND count < 0
