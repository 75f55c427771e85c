SELECT
    h.station_id, period_start, avg_bikes_available, avg_ebikes_available,
    name, capacity, is_charging_station,
    d.date AS info_date,
    CASE WHEN capacity > 0 THEN avg_bikes_available / capacity END AS fill_rate
FROM station_hours AS h
ASOF LEFT JOIN daily_stations AS d ON d.station_id = h.station_id AND h.date >= d.date
