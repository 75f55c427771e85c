WITH ids AS (
    SELECT DISTINCT station_id, TRY_CAST(trim(station_id) AS INTEGER) AS id
    FROM (SELECT station_id FROM ingest_status UNION ALL SELECT station_id FROM ingest_info)
    WHERE regexp_full_match(trim(station_id), '[+-]?[0-9]+')
),
hours AS (
    SELECT
        id, date, (date || ' ' || hour || ':00')::TIMESTAMP AS period_start,
        avg(num_bikes_available) AS avg_bikes_available,
        avg(boost_count + efit_count) AS avg_ebikes_available,
        avg(num_docks_available) AS avg_docks_available,
        avg(num_docks_disabled) AS avg_docks_disabled
    FROM ingest_status
    LEFT JOIN ids USING (station_id)
    GROUP BY ALL
)
SELECT
    id AS station_id, name, date::DATE AS date, 'hourly' AS time_period, period_start,
    strftime(period_start, '%a') AS week_day, capacity, is_charging_station, lat, lon,
    COLUMNS('^avg_'),
    avg_bikes_available / nullif(avg_bikes_available + avg_docks_available, 0)
        AS avg_availability_ratio
FROM hours
LEFT JOIN (FROM ingest_info JOIN ids USING (station_id)) USING (id, date)
