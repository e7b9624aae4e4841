SELECT state, date, type, status, count FROM timeseries WHERE type IN ('Delta', 'Delta7', 'Total') AND status IN ('Tested', 'Confirmed', 'Recovered', 'Deceased', 'Vaccinated1', 'Vaccinated2', 'Other')
