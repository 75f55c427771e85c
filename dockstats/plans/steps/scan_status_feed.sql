SELECT
    capture_id,
    feed_id,
    captured_at,
    entry_no,
    entry ->> 'station_id' AS station_id,
    (entry ->> 'num_bikes_available')::BIGINT AS num_bikes_available,
    (entry ->> 'num_docks_available')::BIGINT AS num_docks_available,
    (entry ->> 'num_docks_disabled')::BIGINT AS num_docks_disabled,
    (entry ->> 'last_reported')::BIGINT AS last_reported,
    (entry ->> 'is_charging_station')::BOOLEAN AS is_charging_station,
    entry ->> 'status' AS status,
    (entry ->> 'is_installed')::BOOLEAN AS is_installed,
    (entry ->> 'is_renting')::BOOLEAN AS is_renting,
    (entry ->> 'is_returning')::BOOLEAN AS is_returning,
    to_json(from_json(
        json_extract(entry, '$.vehicle_types_available'),
        '[{"vehicle_type_id": "VARCHAR", "count": "BIGINT"}]'
    ))::VARCHAR AS vehicle_types_available
FROM accepted_entries
WHERE feed_kind = 'status'
