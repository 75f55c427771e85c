WITH hours AS (
    SELECT
        station_id, date, date_trunc('hour', slot) AS period_start,
        avg(bikes) AS avg_bikes_available,
        avg(ebikes) AS avg_ebikes_available,
        avg(docks) AS avg_docks_available,
        avg(disabled) AS avg_docks_disabled,
        avg(bikes) / nullif(avg(bikes) + avg(docks), 0) AS avg_availability_ratio
    FROM observations
    WHERE filed_right AND date IN (DATE '2023-04-02', DATE '2023-04-03')
    GROUP BY ALL
)
SELECT
    h.station_id, name, h.date, 'hourly' AS time_period, period_start,
    strftime(h.date, '%a') AS week_day, capacity, is_charging_station, lat, lon, COLUMNS('^avg_')
FROM hours AS h
LEFT JOIN typed_info AS i
    ON i.station_id = h.station_id AND left(i.snapshot_key, 8) = strftime(h.date, '%Y%m%d')
