SELECT station_id, date, hour, avg_bikes_available, avg_docks_available, avg_availability_ratio
FROM station_hours
