SELECT
    grouping(is_charging_station, physical_configuration, week_day, hour)::INTEGER AS rolled_up,
    is_charging_station, physical_configuration, week_day, hour,
    count(DISTINCT station_id) AS stations,
    count(*) AS station_hours,
    avg(avg_bikes_available) AS mean_bikes,
    avg(avg_ebikes_available) AS mean_ebikes,
    avg(avg_docks_available) AS mean_docks
FROM station_hours
LEFT JOIN current_stations USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY CUBE (is_charging_station, physical_configuration, week_day, hour)
HAVING count(*) > 0
