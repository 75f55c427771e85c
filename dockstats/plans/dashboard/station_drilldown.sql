SELECT station_id, period_start, name, capacity, COLUMNS('^avg_')
FROM station_hours
LEFT JOIN daily_stations USING (station_id, date)
WHERE station_id IN (1000, 1001, 1002) AND date BETWEEN DATE '2023-03-27' AND DATE '2023-04-09'
