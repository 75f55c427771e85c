SELECT
    station_id, name, date, 'hourly' AS time_period, period_start, week_day,
    capacity, is_charging_station, lat, lon, COLUMNS('^avg_')
FROM station_hours
LEFT JOIN typed_info USING (station_id, date)
