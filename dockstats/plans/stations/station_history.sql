WITH days AS (
    SELECT
        *,
        struct_pack(
            name, physical_configuration, lat, lon, address, capacity,
            is_charging_station, is_virtual_station
        ) AS details
    FROM daily_stations
),
starts AS (
    SELECT *
    FROM days
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY station_id ORDER BY date)
),
versions AS (
    SELECT *, row_number() OVER by_date AS version_no, lead(date) OVER by_date AS valid_to
    FROM starts
    WINDOW by_date AS (PARTITION BY station_id ORDER BY date)
)
SELECT
    station_id,
    version_no::INTEGER AS version_no,
    date AS valid_from,
    valid_to,
    (
        SELECT max(d.date)
        FROM days AS d
        WHERE d.station_id = v.station_id AND (v.valid_to IS NULL OR d.date < v.valid_to)
    ) AS last_seen,
    details.*
FROM versions AS v
