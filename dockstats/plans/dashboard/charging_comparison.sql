SELECT
    is_charging_station,
    count(DISTINCT station_id) AS stations,
    count(*) AS station_hours,
    avg(COLUMNS('^avg_'))
FROM station_hours
LEFT JOIN daily_stations USING (station_id, date)
GROUP BY is_charging_station
