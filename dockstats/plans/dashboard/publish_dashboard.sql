SELECT
    'overview' AS report,
    period_start,
    NULL::INTEGER AS station_id,
    NULL::BOOLEAN AS after_change,
    NULL::BOOLEAN AS is_charging_station,
    count(DISTINCT hours.station_id) AS stations,
    count(*) AS station_hours,
    sum(avg_bikes_available) AS bikes,
    sum(avg_ebikes_available) AS ebikes,
    sum(avg_docks_available) AS docks
FROM station_hours AS hours
GROUP BY period_start
UNION ALL
SELECT
    'station', NULL, station_id, date >= '2023-04-03', NULL, 1, count(*),
    avg(avg_bikes_available), avg(avg_ebikes_available), avg(avg_docks_available)
FROM station_hours
WHERE station_id IS NOT NULL
GROUP BY station_id, date >= '2023-04-03'
UNION ALL
SELECT
    'charging', NULL, NULL, NULL, is_charging_station, count(DISTINCT station_id), count(*),
    avg(avg_bikes_available), avg(avg_ebikes_available), avg(avg_docks_available)
FROM station_hours
LEFT JOIN daily_stations USING (station_id, date)
GROUP BY is_charging_station
