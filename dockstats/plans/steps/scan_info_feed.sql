SELECT
    capture_id,
    feed_id,
    captured_at,
    entry_no,
    entry ->> 'station_id' AS station_id,
    entry ->> 'name' AS name,
    entry ->> 'physical_configuration' AS physical_configuration,
    (entry ->> 'lat')::DOUBLE AS lat,
    (entry ->> 'lon')::DOUBLE AS lon,
    entry ->> 'address' AS address,
    (entry ->> 'capacity')::BIGINT AS capacity,
    (entry ->> 'is_charging_station')::BOOLEAN AS is_charging_station,
    (entry ->> 'is_virtual_station')::BOOLEAN AS is_virtual_station
FROM accepted_entries
WHERE feed_kind = 'info'
