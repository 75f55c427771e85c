WITH hours AS (
    SELECT
        station_id, date, date_trunc('hour', slot) AS period_start,
        avg(bikes) AS avg_bikes_available,
        avg(ebikes) AS avg_ebikes_available,
        avg(docks) AS avg_docks_available,
        avg(disabled) AS avg_docks_disabled,
        avg(bikes) / nullif(avg(bikes) + avg(docks), 0) AS avg_availability_ratio
    FROM on_time_observations
    GROUP BY ALL
)
SELECT
    station_id, name, h.date, 'hourly' AS time_period, period_start,
    strftime(h.date, '%a') AS week_day, capacity, is_charging_station, lat, lon, COLUMNS('^avg_')
FROM hours AS h
LEFT JOIN current_stations USING (station_id)
WHERE period_start + INTERVAL 120 MINUTE <= (SELECT max(slot) FROM on_time_observations)
