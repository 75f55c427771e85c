SELECT station_id, date, hour, period_start FROM station_hours
