SELECT state, district, date, type, status, count FROM district_series WHERE type IN ('Delta', 'Delta7', 'Total') AND status IN ('Tested', 'Confirmed', 'Recovered', 'Deceased', 'Vaccinated1', 'Vaccinated2', 'Other')
