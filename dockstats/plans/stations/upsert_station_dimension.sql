WITH offers AS (
    SELECT * REPLACE (TRY_CAST(trim(station_id) AS INTEGER) AS station_id)
    FROM scan_info_feed
    WHERE regexp_full_match(trim(station_id), '[+-]?[0-9]+')
),
candidates AS (
    SELECT
        *,
        struct_pack(
            name, physical_configuration, lat, lon, address, capacity,
            is_charging_station, is_virtual_station
        ) AS details
    FROM (
        SELECT *, true AS is_stored FROM current_stations
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM offers WHERE station_id IS NOT NULL
    )
)
SELECT
    station_id, name, physical_configuration, lat, lon, address, capacity,
    is_charging_station, is_virtual_station, feed_id, captured_at,
    CASE
        WHEN former IS NULL THEN 'inserted'
        WHEN details IS DISTINCT FROM former THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM candidates
LEFT JOIN (SELECT station_id, details AS former FROM candidates WHERE is_stored) USING (station_id)
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY captured_at DESC, is_stored DESC, capture_id DESC, entry_no DESC
) = 1
