SELECT
    feed_id,
    entry_no,
    CASE WHEN regexp_full_match(trim(station_id), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(station_id) AS INTEGER) END AS station_id,
    name, physical_configuration, lat, lon, address, capacity,
    is_charging_station, is_virtual_station,
    captured_at::DATE AS date,
    string_split(name, ' / ')[1] AS street_1,
    string_split(name, ' / ')[2] AS street_2
FROM scan_info_feed
WHERE capture_id IN (
    SELECT last(capture_id ORDER BY captured_at, capture_id)
    FROM judged_documents
    WHERE feed_kind = 'info' AND verdict = 'ok'
    GROUP BY feed_id
)
