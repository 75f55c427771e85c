SELECT h.* EXCLUDE (week_day), name, capacity, is_charging_station, lat, lon
FROM hourly_averages AS h
LEFT JOIN current_stations USING (station_id)
