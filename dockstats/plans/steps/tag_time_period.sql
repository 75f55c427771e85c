SELECT station_id, date, hour, 'hourly' AS time_period, snapshots FROM station_hours
