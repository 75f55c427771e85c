SELECT * EXCLUDE (period_start, weekend, snapshots, avg_availability_ratio) FROM station_hours
